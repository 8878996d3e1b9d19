WITH kept AS (
  SELECT *,
         TRY_CAST(trim(cod_distrito) AS INTEGER) AS cd,
         TRY_CAST(trim(cod_barrio) AS INTEGER) AS cb,
         upper(trim(distrito, ' ' || chr(160))) AS distrito_n,
         upper(trim(barrio, ' ' || chr(160))) AS barrio_n,
         coalesce(contador, 0) AS c,
         coalesce(contains(upper(clasificacion_ambiental), 'ECO'), false) AS f_eco,
         coalesce(contains(upper(clasificacion_ambiental), 'CERO'), false) AS f_cero,
         coalesce(contains(upper(tipo_carburante), 'ELECTRICO') OR contains(upper(tipo_carburante), 'ELÉCTRICO'), false) AS f_elec,
         coalesce(contains(upper(tipo_carburante), 'HIBRIDO') OR contains(upper(tipo_carburante), 'HÍBRIDO'), false) AS f_hib,
         coalesce(contains(upper(tipo_carburante), 'ENCHUFABLE') OR contains(upper(tipo_carburante), 'PHEV'), false) AS f_phev,
         coalesce(contains(upper(tipo_vehiculo), 'TURISMO'), false) AS f_tur
  FROM vehicle_registry
  WHERE TRY_CAST(trim(cod_distrito) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(cod_barrio) AS INTEGER) IS NOT NULL
    AND TRY_CAST(trim(cod_distrito) AS INTEGER) <> 0 AND TRY_CAST(trim(cod_barrio) AS INTEGER) <> 0
    AND trim(barrio) IS DISTINCT FROM '--'
), aged AS (
  SELECT *, CASE WHEN TRY_CAST(trim(anio_matriculacion) AS DOUBLE) <> 0
                 THEN 2026 - TRY_CAST(trim(anio_matriculacion) AS DOUBLE) END AS age
  FROM kept WHERE ejercicio = 2025
)
SELECT cb AS cod_barrio, cd AS cod_distrito, barrio_n AS barrio, distrito_n AS distrito, ejercicio,
       sum(c) AS total_vehiculos,
       sum(CASE WHEN f_tur THEN c ELSE 0 END) AS total_turismos,
       sum(CASE WHEN f_cero THEN c ELSE 0 END) AS vehiculos_cero,
       sum(CASE WHEN f_eco THEN c ELSE 0 END) AS vehiculos_eco,
       sum(CASE WHEN f_eco OR f_cero THEN c ELSE 0 END) AS vehiculos_eco_cero,
       sum(CASE WHEN f_elec THEN c ELSE 0 END) AS vehiculos_electricos,
       sum(CASE WHEN f_hib THEN c ELSE 0 END) AS vehiculos_hibridos,
       sum(CASE WHEN f_phev THEN c ELSE 0 END) AS vehiculos_phev,
       vehiculos_cero / nullif(total_vehiculos, 0) AS pct_cero,
       vehiculos_eco / nullif(total_vehiculos, 0) AS pct_eco,
       vehiculos_eco_cero / nullif(total_vehiculos, 0) AS pct_eco_cero,
       vehiculos_electricos / nullif(total_vehiculos, 0) AS pct_electricos,
       sum(age * contador) FILTER (WHERE age IS NOT NULL AND contador IS NOT NULL)
         / nullif(sum(contador) FILTER (WHERE age IS NOT NULL AND contador IS NOT NULL), 0) AS antiguedad_media,
       'barrio' AS nivel_geografico,
       'Padrón de vehículos - Ayuntamiento de Madrid' AS fuente
FROM aged GROUP BY 1, 2, 3, 4, 5
