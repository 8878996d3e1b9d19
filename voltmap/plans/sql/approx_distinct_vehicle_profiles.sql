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
)
SELECT cb AS cod_barrio, ejercicio,
       count(DISTINCT (upper(trim(tipo_vehiculo)), upper(trim(clasificacion_ambiental)),
                       upper(trim(tipo_carburante)), upper(trim(anio_matriculacion)))) AS n_profiles_est
FROM kept GROUP BY 1, 2
