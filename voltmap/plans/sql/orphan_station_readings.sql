WITH active AS (
  SELECT DISTINCT estacion FROM air_stations WHERE lower(trim(situacion)) = 'alta'
)
SELECT a.estacion, count(*) AS n_rows, count(DISTINCT magnitud) AS n_magnitudes,
       min(ano * 100 + mes) AS first_month, max(ano * 100 + mes) AS last_month,
       a.estacion IN (SELECT estacion FROM air_stations) AS listed
FROM air_daily a
WHERE a.estacion NOT IN (SELECT estacion FROM active)
GROUP BY a.estacion
