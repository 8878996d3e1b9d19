WITH cur AS (
  SELECT DISTINCT * EXCLUDE (_latest) FROM (
    SELECT *, max(loaded_at) OVER (PARTITION BY estacion, magnitud, punto_muestreo, ano, mes) AS _latest
    FROM air_daily) t
  WHERE loaded_at = _latest
),
days AS (
  SELECT estacion, magnitud, punto_muestreo, ano, mes, loaded_at,
         unnest(range(1, 32)) AS dia,
         unnest([d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16, d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29, d30, d31]) AS valor,
         unnest([v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, v29, v30, v31]) AS flag
  FROM cur
),
vdays AS (
  SELECT *, trim(flag) = 'V' AND valor IS NOT NULL AS valido FROM days
)
SELECT trim(split_part(punto_muestreo, '_', 1)) AS id_estacion_site, estacion, ano, mes,
       ano * 100 + mes AS id_tiempo, avg(valor) AS no2_media_mes, count(*) AS dias_validos
FROM vdays
WHERE magnitud = 8 AND valido
GROUP BY 1, 2, 3, 4, 5
