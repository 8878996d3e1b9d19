WITH sites AS (
  SELECT estacion, count(DISTINCT site) AS n_sites, min(site) AS id_estacion_site
  FROM (SELECT estacion, nullif(trim(split_part(punto_muestreo, '_', 1)), '') AS site FROM air_daily) s
  WHERE site IS NOT NULL GROUP BY estacion
)
SELECT s.id_estacion_site, a.estacion, trim(a.situacion) AS situacion, coalesce(a.nombre_estacion, '') AS nombre_estacion,
       TRY_CAST(replace(trim(a.lat), ',', '.') AS DOUBLE) AS lat, TRY_CAST(replace(trim(a.lon), ',', '.') AS DOUBLE) AS lon,
       TRY_CAST(trim(a.cod_dis) AS INTEGER) AS cod_dis, TRY_CAST(trim(a.cod_bar) AS INTEGER) AS cod_bar,
       trim(a.nombre_barrio) AS nombre_barrio, trim(a.nombre_distrito) AS nombre_distrito,
       coalesce(a.fecha_extraccion, CAST(current_date AS VARCHAR)) AS fecha_extraccion
FROM air_stations a LEFT JOIN sites s USING (estacion)
WHERE lower(trim(a.situacion)) = 'alta'
