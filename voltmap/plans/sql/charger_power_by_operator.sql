WITH s AS (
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
SELECT trim(operador) AS operador, count(*) AS n_listings, count(DISTINCT id_punto) AS n_sites,
       sum(coalesce(no_equipos, 0)) AS n_units,
       sum(CASE WHEN len(power) > 0 THEN list_sum(power) END) AS potencia_total_kw,
       max(CASE WHEN len(power) > 0 THEN list_max(power) END) AS potencia_max_kw,
       count(*) FILTER (WHERE len(power) = 0) AS n_unparsed
FROM dim GROUP BY 1
