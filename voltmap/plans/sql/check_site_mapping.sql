WITH sites AS (
  SELECT s.*, TRY_CAST(trim(z.cod_bar) AS INTEGER) AS zone_code, TRY_CAST(trim(z.coddis) AS INTEGER) AS zone_dis
  FROM charging_sites s
  LEFT JOIN zones z ON trim(regexp_replace(strip_accents(upper(trim(replace(z.nombre, chr(160), ' ')))), '\s+', ' ', 'g')) = trim(regexp_replace(strip_accents(upper(trim(replace(s.barrio, chr(160), ' ')))), '\s+', ' ', 'g')) AND trim(regexp_replace(strip_accents(upper(trim(replace(z.nomdis, chr(160), ' ')))), '\s+', ' ', 'g')) = trim(regexp_replace(strip_accents(upper(trim(replace(s.distrito, chr(160), ' ')))), '\s+', ' ', 'g'))
)
SELECT trim(barrio, ' ' || chr(160)) AS barrio, trim(distrito, ' ' || chr(160)) AS distrito,
       trim(regexp_replace(strip_accents(upper(trim(replace(any_value(barrio), chr(160), ' ')))), '\s+', ' ', 'g')) AS barrio_norm, trim(regexp_replace(strip_accents(upper(trim(replace(any_value(distrito), chr(160), ' ')))), '\s+', ' ', 'g')) AS distrito_norm,
       count(*) AS n_sites
FROM sites WHERE zone_code IS NULL
GROUP BY 1, 2
