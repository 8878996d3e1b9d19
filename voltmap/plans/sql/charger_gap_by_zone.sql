WITH chg AS (WITH s AS (
  SELECT *,
         trim(regexp_replace(replace(replace(lower(coalesce(caracteristicas_equipo, '')), chr(160), ' '), ',', '.'),
                             '\s+', ' ', 'g')) AS t
  FROM charging_sites
),
p AS (
  SELECT *,
         regexp_extract_all(t, '(\d+)\s*equipos?n?\s*(?:de\s*)?(\d+(?:\.\d+)?)\s*kw', 1) AS ns,
         regexp_extract_all(t, '(\d+)\s*equipos?n?\s*(?:de\s*)?(\d+(?:\.\d+)?)\s*kw', 2) AS ps,
         list_transform(regexp_extract_all(t, '(\d+(?:\.\d+)?)\s*kw', 1), lambda x: CAST(x AS DOUBLE)) AS loose0
  FROM s
),
q AS (
  SELECT *,
         flatten(list_transform(range(1, len(ns) + 1),
                 lambda i: list_transform(range(CAST(ns[i] AS BIGINT)), lambda j: CAST(ps[i] AS DOUBLE)))) AS by_units,
         CASE WHEN len(loose0) > 1 THEN list_filter(loose0, lambda x: x <> 22) ELSE loose0 END AS loose
  FROM p
),
dim AS (
  SELECT *,
         CASE WHEN len(by_units) > 0 THEN by_units
              WHEN len(loose) = 0 THEN []::DOUBLE[]
              ELSE list_transform(range(CASE WHEN no_equipos IS NULL THEN 1 ELSE greatest(no_equipos, 0) END),
                                  lambda j: list_max(loose)) END AS power
  FROM q
)
SELECT dim.id, TRY_CAST(trim(z.cod_bar) AS INTEGER) AS cod_bar, TRY_CAST(trim(z.coddis) AS INTEGER) AS cod_dis,
       trim(dim.id_punto) AS id_punto, trim(dim.operador) AS operador, trim(dim.ubicacion) AS ubicacion,
       trim(dim.ubicacion) || ', ' || trim(dim.distrito) || ', Madrid, Spain' AS direccion_completa,
       trim(dim.emplazamiento) AS emplazamiento, dim.no_equipos AS numero_equipos,
       CASE WHEN len(power) > 0 THEN list_sum(power) END AS potencia_total_kw,
       CASE WHEN len(power) > 0 THEN list_max(power) END AS potencia_max_kw
FROM dim LEFT JOIN zones z ON trim(regexp_replace(strip_accents(upper(trim(replace(z.nombre, chr(160), ' ')))), '\s+', ' ', 'g')) = trim(regexp_replace(strip_accents(upper(trim(replace(dim.barrio, chr(160), ' ')))), '\s+', ' ', 'g')) AND trim(regexp_replace(strip_accents(upper(trim(replace(z.nomdis, chr(160), ' ')))), '\s+', ' ', 'g')) = trim(regexp_replace(strip_accents(upper(trim(replace(dim.distrito, chr(160), ' ')))), '\s+', ' ', 'g'))
),
veh AS (WITH kept AS (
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
FROM aged GROUP BY 1, 2, 3, 4, 5),
ev AS (SELECT cod_barrio, sum(vehiculos_eco_cero) AS eco_cero, sum(vehiculos_electricos) AS elec FROM veh GROUP BY 1),
sup AS (SELECT cod_bar, sum(coalesce(numero_equipos, 0)) AS units, sum(potencia_total_kw) AS kw
        FROM chg WHERE cod_bar IS NOT NULL GROUP BY 1),
z AS (SELECT TRY_CAST(trim(cod_bar) AS INTEGER) AS cod_bar FROM zones)
SELECT z.cod_bar, coalesce(ev.eco_cero, 0) AS vehiculos_eco_cero, coalesce(ev.elec, 0) AS vehiculos_electricos,
       coalesce(sup.units, 0) AS n_units, coalesce(sup.kw, 0) AS potencia_total_kw,
       coalesce(ev.elec, 0) / nullif(coalesce(sup.units, 0), 0) AS ev_per_unit,
       coalesce(sup.kw, 0) / nullif(coalesce(ev.elec, 0), 0) AS kw_per_ev
FROM z LEFT JOIN ev ON ev.cod_barrio = z.cod_bar LEFT JOIN sup ON sup.cod_bar = z.cod_bar
