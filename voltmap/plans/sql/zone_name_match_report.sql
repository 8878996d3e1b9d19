WITH zone_keys AS (
  SELECT DISTINCT trim(regexp_replace(regexp_replace(trim(regexp_replace(strip_accents(upper(trim(replace(nombre, chr(160), ' ')))), '\s+', ' ', 'g')), '[,-]', '', 'g'), ' +', ' ', 'g')) AS k FROM zones
),
names AS (
  SELECT 'zone_areas' AS source, nombre AS name FROM zone_areas
  UNION ALL SELECT 'charging_sites', barrio FROM charging_sites
  UNION ALL SELECT 'vehicle_registry', barrio FROM vehicle_registry
  UNION ALL SELECT 'air_stations', nombre_barrio FROM air_stations
  UNION ALL SELECT 'belt_weights', nombre_barrio FROM belt_weights
),
spellings AS (
  SELECT source, name, count(*) AS n,
         trim(regexp_replace(regexp_replace(trim(regexp_replace(strip_accents(upper(trim(replace(name, chr(160), ' ')))), '\s+', ' ', 'g')), '[,-]', '', 'g'), ' +', ' ', 'g')) AS k
  FROM names GROUP BY source, name
)
SELECT source, count(name) AS n_spellings,
       count(*) FILTER (WHERE name IS NOT NULL AND k IN (SELECT k FROM zone_keys)) AS n_matched,
       coalesce(sum(n) FILTER (WHERE name IS NOT NULL AND k NOT IN (SELECT k FROM zone_keys)), 0) AS n_rows_unmatched,
       coalesce(sum(n) FILTER (WHERE name IS NULL), 0) AS n_rows_null
FROM spellings GROUP BY source
