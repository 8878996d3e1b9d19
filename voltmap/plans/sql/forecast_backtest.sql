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
), hist AS (
  SELECT cb AS fk_cod_bar, ejercicio AS anio, sum(CASE WHEN f_eco OR f_cero THEN c ELSE 0 END) AS eco_cero
  FROM kept GROUP BY cb, cd, barrio_n, distrito_n, ejercicio
),
known AS (SELECT * FROM hist WHERE fk_cod_bar IN (SELECT cod_bar FROM zone_areas)),
y AS (SELECT fk_cod_bar, anio, sum(eco_cero) AS y FROM known GROUP BY 1, 2),
fit AS (
  SELECT fk_cod_bar, CAST(count(*) AS HUGEINT) AS n, CAST(sum(anio) AS HUGEINT) AS sx, CAST(sum(y) AS HUGEINT) AS sy, CAST(sum(CAST(anio AS HUGEINT) * CAST(y AS HUGEINT)) AS HUGEINT) AS sxy, CAST(sum(CAST(anio AS HUGEINT) * anio) AS HUGEINT) AS sxx, arg_max(y, anio) AS y_last
  FROM y WHERE anio < 2025 GROUP BY 1
),
p AS (
  SELECT f.fk_cod_bar, greatest(0.0, CASE WHEN n * sxx - sx * sx = 0 THEN CAST(y_last AS DOUBLE) ELSE CAST(sy * (n * sxx - sx * sx) + (n * sxy - sx * sy) * (n * 2025 - sx) AS DOUBLE) / CAST(n * (n * sxx - sx * sx) AS DOUBLE) END) AS predicted,
         y.y AS actual
  FROM fit f JOIN y ON y.fk_cod_bar = f.fk_cod_bar AND y.anio = 2025
)
SELECT fk_cod_bar, predicted, actual, abs(predicted - actual) AS abs_error,
       abs(predicted - actual) / nullif(actual, 0) AS rel_error
FROM p
