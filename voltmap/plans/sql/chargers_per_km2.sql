WITH sites AS (
  SELECT s.*, TRY_CAST(trim(z.cod_bar) AS INTEGER) AS zone_code, TRY_CAST(trim(z.coddis) AS INTEGER) AS zone_dis
  FROM charging_sites s
  LEFT JOIN zones z ON trim(regexp_replace(strip_accents(upper(trim(replace(z.nombre, chr(160), ' ')))), '\s+', ' ', 'g')) = trim(regexp_replace(strip_accents(upper(trim(replace(s.barrio, chr(160), ' ')))), '\s+', ' ', 'g')) AND trim(regexp_replace(strip_accents(upper(trim(replace(z.nomdis, chr(160), ' ')))), '\s+', ' ', 'g')) = trim(regexp_replace(strip_accents(upper(trim(replace(s.distrito, chr(160), ' ')))), '\s+', ' ', 'g'))
),
supply AS (
  SELECT zone_code, count(*) AS n, sum(coalesce(no_equipos, 0)) AS u FROM sites
  WHERE zone_code IS NOT NULL GROUP BY 1
),
geo AS (SELECT cod_bar, TRY_CAST(replace(trim(area), ',', '.') AS DOUBLE) / 1000000 AS area_km2 FROM zone_areas)
SELECT g.cod_bar, g.area_km2, coalesce(s.n, 0) AS n_listings, coalesce(s.u, 0) AS n_units,
       coalesce(s.n, 0) / nullif(g.area_km2, 0) AS listings_per_km2,
       coalesce(s.u, 0) / nullif(g.area_km2, 0) AS units_per_km2
FROM geo g LEFT JOIN supply s ON s.zone_code = g.cod_bar
