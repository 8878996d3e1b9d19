WITH g AS (
  SELECT row_no, cells[1] AS c1, cells[2] AS ranges,
         CASE WHEN regexp_matches(trim(cells[1]), '^\d{2}\.') AND NOT regexp_matches(trim(cells[1]), '^\d{2}\.\d')
              THEN substr(trim(cells[1]), 1, 2) END AS did,
         CASE WHEN regexp_matches(trim(cells[1]), '^\d{2}\.') AND NOT regexp_matches(trim(cells[1]), '^\d{2}\.\d')
              THEN trim(regexp_replace(trim(cells[1]), '^\d{2}\.\s*', '')) END AS dname
  FROM report_rows WHERE report = 'secciones_por_barrio' AND row_no > 5
),
f AS (
  SELECT *, last_value(did IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS distrito_id,
            last_value(dname IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS distrito_nombre
  FROM g
),
z AS (
  SELECT row_no, distrito_id, distrito_nombre,
         regexp_extract(c1, '^\s*(\d{2}\.\d+)', 1) AS codigo_barrio,
         trim(regexp_replace(c1, '^\s*\d{2}\.\d+\s+', '')) AS nombre_barrio,
         string_split(replace(replace(replace(coalesce(ranges, ''), 'De ', ''), ' y ', ','), ' ', ''), ',') AS parts
  FROM f WHERE regexp_matches(c1, '^\s*\d{2}\.\d')
),
p AS (
  SELECT row_no, distrito_id, distrito_nombre, codigo_barrio, nombre_barrio, generate_subscripts(parts, 1) AS pos,
         unnest(parts) AS part
  FROM z
),
s AS (
  SELECT *, unnest(CASE
      WHEN contains(part, 'a') AND regexp_full_match(part, '\d+a\d+')
           AND CAST(split_part(part, 'a', 2) AS INTEGER) >= CAST(split_part(part, 'a', 1) AS INTEGER)
        THEN range(CAST(split_part(part, 'a', 1) AS INTEGER), CAST(split_part(part, 'a', 2) AS INTEGER) + 1)
      WHEN NOT contains(part, 'a') AND regexp_full_match(part, '\d+') THEN [CAST(part AS BIGINT)]
      ELSE []::BIGINT[] END) AS seccion
  FROM p
),
r AS (
  SELECT *, distrito_id || '_' || lpad(CAST(seccion AS VARCHAR), 3, '0') AS nexo,
         row_number() OVER (PARTITION BY distrito_id || '_' || lpad(CAST(seccion AS VARCHAR), 3, '0')
                            ORDER BY row_no, pos, seccion) AS rn
  FROM s
)
SELECT nexo, distrito_id, distrito_nombre, codigo_barrio, nombre_barrio, CAST(seccion AS INTEGER) AS seccion
FROM r WHERE rn = 1
