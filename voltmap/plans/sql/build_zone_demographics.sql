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
),
cw AS (SELECT nexo, distrito_id, distrito_nombre, codigo_barrio, nombre_barrio, CAST(seccion AS INTEGER) AS seccion
FROM r WHERE rn = 1),
ig AS (
  SELECT row_no, cells,
         last_value(nullif(regexp_extract(trim(cells[1]), '^(\d{2})', 1), '') IGNORE NULLS)
           OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS distrito_id
  FROM report_rows WHERE report = 'indicadores_seccion' AND row_no > 6
),
it AS (
  SELECT *, trim(cells[2]) AS tract,
         row_number() OVER (PARTITION BY distrito_id, trim(cells[2]) ORDER BY row_no) AS rn
  FROM ig WHERE regexp_full_match(trim(cells[2]), '\d{3}')
),
ind AS (
  SELECT distrito_id || '_' || tract AS nexo, distrito_id, CAST(tract AS INTEGER) AS seccion,
         TRY_CAST(trim(cells[3]) AS DOUBLE) AS densidad_habitantes_ha, TRY_CAST(trim(cells[4]) AS DOUBLE) AS media, TRY_CAST(trim(cells[5]) AS DOUBLE) AS indice_de_juventud,
         TRY_CAST(trim(cells[7]) AS DOUBLE) AS indice_de_envejecimiento, TRY_CAST(trim(cells[8]) AS DOUBLE) AS indice_de_dependencia,
         TRY_CAST(trim(cells[9]) AS DOUBLE) AS proporcion_de_juventud, TRY_CAST(trim(cells[10]) AS DOUBLE) AS proporcion_de_envejecimiento,
         TRY_CAST(trim(cells[11]) AS DOUBLE) AS pct_poblacion_extranjera, TRY_CAST(trim(cells[12]) AS DOUBLE) AS col_65_y_mas
  FROM it WHERE rn = 1
),
t AS (
  SELECT i.*, cw.nombre_barrio, coalesce(i.densidad_habitantes_ha, 0) AS w FROM ind i JOIN cw USING (nexo)
),
zk AS (SELECT trim(regexp_replace(replace(replace(strip_accents(upper(trim(replace(nombre, chr(160), ' ')))), ',', ''), '-', ''), '\s+', ' ', 'g')) AS k, TRY_CAST(trim(cod_bar) AS INTEGER) AS cod_barrio FROM zones)
SELECT CAST(CAST(t.distrito_id AS INTEGER) AS VARCHAR) || '_' || CAST(zk.cod_barrio AS VARCHAR) AS clave_barrio_dem,
       CAST(t.distrito_id AS INTEGER) AS coddis, t.nombre_barrio, zk.cod_barrio,
       coalesce(sum(coalesce(media, 0) * w) / nullif(sum(w), 0), 0) AS media,
       coalesce(sum(coalesce(indice_de_juventud, 0) * w) / nullif(sum(w), 0), 0) AS indice_de_juventud,
       coalesce(sum(coalesce(indice_de_envejecimiento, 0) * w) / nullif(sum(w), 0), 0) AS indice_de_envejecimiento,
       coalesce(sum(coalesce(indice_de_dependencia, 0) * w) / nullif(sum(w), 0), 0) AS indice_de_dependencia,
       coalesce(sum(coalesce(proporcion_de_juventud, 0) * w) / nullif(sum(w), 0), 0) AS proporcion_de_juventud,
       coalesce(sum(coalesce(proporcion_de_envejecimiento, 0) * w) / nullif(sum(w), 0), 0) AS proporcion_de_envejecimiento,
       coalesce(sum(coalesce(pct_poblacion_extranjera, 0) * w) / nullif(sum(w), 0), 0) AS pct_poblacion_extranjera,
       coalesce(sum(coalesce(col_65_y_mas, 0) * w) / nullif(sum(w), 0), 0) AS col_65_y_mas
FROM t JOIN zk ON zk.k = trim(regexp_replace(replace(replace(strip_accents(upper(trim(replace(t.nombre_barrio, chr(160), ' ')))), ',', ''), '-', ''), '\s+', ' ', 'g'))
GROUP BY t.distrito_id, t.nombre_barrio, zk.cod_barrio
