WITH r AS (
  SELECT *, TRY_CAST(trim(cod_distrito) AS INTEGER) AS cd, TRY_CAST(trim(cod_barrio) AS INTEGER) AS cb
  FROM vehicle_registry
)
SELECT ejercicio, cod_distrito, distrito, cod_barrio, barrio, tipo_vehiculo, clasificacion_ambiental,
       tipo_carburante, anio_matriculacion, contador, fichero,
       CASE WHEN cd IS NULL THEN 'null_district_code'
            WHEN cb IS NULL THEN 'null_zone_code'
            WHEN cd = 0 OR cb = 0 THEN 'zero_code'
            WHEN trim(barrio) = '--' THEN 'placeholder_name' END AS reason
FROM r
WHERE reason IS NOT NULL
