WITH r AS (
  SELECT *, TRY_CAST(trim(cod_distrito) AS INTEGER) AS cd, TRY_CAST(trim(cod_barrio) AS INTEGER) AS cb
  FROM vehicle_registry
),
d AS (SELECT ejercicio, fichero, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM vehicle_registry) x GROUP BY 1, 2)
SELECT r.ejercicio, r.fichero, count(*) AS n_rows, sum(coalesce(contador, 0)) AS n_vehicles,
       count(*) FILTER (WHERE contador IS NULL) AS n_null_contador,
       count(*) FILTER (WHERE cd IS NULL OR cb IS NULL OR cd = 0 OR cb = 0) AS n_bad_code,
       count(*) FILTER (WHERE trim(barrio) = '--') AS n_placeholder_name,
       count(*) FILTER (WHERE barrio IS NULL) AS n_null_barrio,
       count(*) FILTER (WHERE coalesce(TRY_CAST(trim(anio_matriculacion) AS INTEGER), 0) = 0) AS n_unknown_reg_year,
       count(*) - any_value(d.n_distinct) AS n_repeat_rows
FROM r JOIN d USING (ejercicio, fichero)
GROUP BY 1, 2
