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
)
SELECT row_number() OVER (ORDER BY id) AS id_fact_recarga, CAST(cod_bar AS BIGINT) AS fk_cod_bar, cod_dis AS fk_cod_dis,
       id_punto, operador, ubicacion, direccion_completa, emplazamiento, numero_equipos, potencia_total_kw,
       potencia_max_kw, CAST(NULL AS DOUBLE) AS latitud, CAST(NULL AS DOUBLE) AS longitud
FROM chg
