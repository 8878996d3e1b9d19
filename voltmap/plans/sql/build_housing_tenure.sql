WITH rows_ AS (
  SELECT trim(regexp_replace(cells[2], '^\d{2}\.\s*', '')) AS dist,
         trim(regexp_replace(cells[3], '^\d{3}\.\s*', '')) AS barr,
         CAST(TRY_CAST(replace(replace(trim(cells[4]), '.', ''), ',', '.') AS DOUBLE) AS BIGINT) AS viv_total, CAST(TRY_CAST(replace(replace(trim(cells[6]), '.', ''), ',', '.') AS DOUBLE) AS BIGINT) AS viv_no_principal, CAST(TRY_CAST(replace(replace(trim(cells[8]), '.', ''), ',', '.') AS DOUBLE) AS BIGINT) AS viv_propiedad,
         CAST(TRY_CAST(replace(replace(trim(cells[10]), '.', ''), ',', '.') AS DOUBLE) AS BIGINT) AS viv_alquiler, CAST(TRY_CAST(replace(replace(trim(cells[12]), '.', ''), ',', '.') AS DOUBLE) AS BIGINT) AS viv_otro
  FROM report_rows
  WHERE report = 'vivienda_tenencia_2021' AND row_no >= 8 AND regexp_matches(cells[3], '^\d{3}\. ')
),
z AS (
  SELECT TRY_CAST(trim(cod_bar) AS INTEGER) AS cod_bar, TRY_CAST(trim(coddis) AS INTEGER) AS cod_dis,
         nombre AS nombre_barrio, nomdis AS nombre_distrito, regexp_replace(trim(regexp_replace(strip_accents(upper(trim(replace(nomdis, chr(160), ' ')))), '\s+', ' ', 'g')), ' ?- ?', '-', 'g') AS kd, trim(regexp_replace(regexp_replace(regexp_replace(trim(regexp_replace(strip_accents(upper(trim(replace(nombre, chr(160), ' ')))), '\s+', ' ', 'g')), ', ?', ' - ', 'g'), ' *- *', ' - ', 'g'), ' +', ' ', 'g')) AS kb
  FROM zones
),
j AS (
  SELECT z.cod_bar, z.cod_dis, z.nombre_barrio, z.nombre_distrito, r.*,
         r.viv_total - r.viv_no_principal AS viv_principal
  FROM rows_ r JOIN z ON z.kd = regexp_replace(trim(regexp_replace(strip_accents(upper(trim(replace(r.dist, chr(160), ' ')))), '\s+', ' ', 'g')), ' ?- ?', '-', 'g') AND z.kb = trim(regexp_replace(regexp_replace(regexp_replace(trim(regexp_replace(strip_accents(upper(trim(replace(r.barr, chr(160), ' ')))), '\s+', ' ', 'g')), ', ?', ' - ', 'g'), ' *- *', ' - ', 'g'), ' +', ' ', 'g'))
)
SELECT cod_bar, cod_dis, nombre_barrio, nombre_distrito, 2021 AS anio_ref, viv_total, viv_no_principal,
       viv_principal, viv_propiedad, viv_alquiler, viv_otro,
       viv_alquiler / viv_principal AS pct_alquiler_principal,
       viv_propiedad / viv_principal AS pct_propiedad_principal,
       viv_otro / viv_principal AS pct_otro_principal,
       viv_no_principal / viv_total AS pct_no_principal_total,
       viv_alquiler / viv_principal + viv_propiedad / viv_principal + viv_otro / viv_principal AS pct_suma_principal,
       'Ayuntamiento de Madrid (CSEBD) - Viviendas por régimen de tenencia y superficie útil' AS fuente,
       current_date AS fecha_pipeline, 'barrio' AS nivel_geografico_origen,
       'directo_desde_CSEBD_barrio' AS metodo_asignacion
FROM j
