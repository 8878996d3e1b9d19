SELECT id_punto, count(*) AS n_listings, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT caracteristicas_equipo) AS n_texts, count(DISTINCT no_equipos) AS n_units_values,
       count(DISTINCT (regexp_replace(strip_accents(upper(trim(replace(barrio, chr(160), ' ')))), '\s+', ' ', 'g'),
                       regexp_replace(strip_accents(upper(trim(replace(distrito, chr(160), ' ')))), '\s+', ' ', 'g'))) = 1 AS same_zone
FROM charging_sites
GROUP BY id_punto
HAVING count(*) >= 2
