WITH st AS (WITH sites AS (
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
WHERE lower(trim(a.situacion)) = 'alta'),
cur AS (
  SELECT DISTINCT * EXCLUDE (_latest) FROM (
    SELECT *, max(loaded_at) OVER (PARTITION BY estacion, magnitud, punto_muestreo, ano, mes) AS _latest
    FROM air_daily WHERE magnitud = 8 AND ano IN (2025, 2026)) t
  WHERE loaded_at = _latest
),
days AS (
  SELECT trim(split_part(punto_muestreo, '_', 1)) AS site, estacion, ano, mes,
         unnest([d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16, d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29, d30, d31]) AS valor, unnest([v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, v29, v30, v31]) AS flag
  FROM cur
),
sm AS (
  SELECT site, estacion, ano, mes, avg(valor) AS m, count(*) AS n
  FROM days WHERE trim(flag) = 'V' AND valor IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT st.cod_bar, st.cod_dis, st.nombre_barrio, st.nombre_distrito, sm.ano * 100 + sm.mes AS id_tiempo,
       avg(sm.m) AS no2_media_mes_barrio, sum(sm.n) AS dias_validos_total, count(DISTINCT sm.site) AS n_estaciones,
       sum(sm.m * sm.n) / sum(sm.n) AS no2_media_mes_barrio_weighted, sm.ano, sm.mes, current_date AS fecha_pipeline
FROM sm JOIN (SELECT DISTINCT id_estacion_site, cod_bar, cod_dis, nombre_barrio, nombre_distrito FROM st) AS st
  ON st.id_estacion_site = sm.site
GROUP BY st.cod_bar, st.cod_dis, st.nombre_barrio, st.nombre_distrito, sm.ano, sm.mes
