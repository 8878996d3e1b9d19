WITH body AS (
  SELECT CAST(cells[1] AS INTEGER) AS ano,
         CASE lower(trim(cells[2]))
           WHEN 'enero' THEN 1 WHEN 'febrero' THEN 2 WHEN 'marzo' THEN 3 WHEN 'abril' THEN 4
           WHEN 'mayo' THEN 5 WHEN 'junio' THEN 6 WHEN 'julio' THEN 7 WHEN 'agosto' THEN 8
           WHEN 'septiembre' THEN 9 WHEN 'octubre' THEN 10 WHEN 'noviembre' THEN 11
           WHEN 'diciembre' THEN 12 END AS mes,
         TRY_CAST(replace(replace(cells[3], '.', ''), ',', '.') AS DOUBLE) AS total,
         TRY_CAST(replace(replace(cells[4], '.', ''), ',', '.') AS DOUBLE) AS outer_
  FROM report_rows
  WHERE report = 'trafico_m40' AND row_no > 5 AND regexp_full_match(cells[1], '\d{4}')
    AND lower(trim(cells[2])) <> 'promedio'
)
SELECT ano * 100 + mes AS id_tiempo, ano, mes, 'Exterior_M40' AS cinturon, outer_ AS trafico FROM body
UNION ALL
SELECT ano * 100 + mes, ano, mes, 'Interior_M40', total - outer_ FROM body
