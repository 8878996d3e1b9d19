WITH rows_ AS (
  SELECT *, CAST(make_date(ano, mes, 1) + INTERVAL 1 MONTH AS TIMESTAMPTZ) AS month_end FROM air_daily
),
per_month AS (
  SELECT ano, mes, count(*) AS n_rows,
         count(*) FILTER (WHERE loaded_at > month_end + INTERVAL 30 DAY) AS n_late,
         max(CAST(floor((epoch(loaded_at) - epoch(month_end)) / 86400) AS BIGINT)) AS max_delay_days
  FROM rows_ GROUP BY 1, 2
),
per_key AS (
  SELECT ano, mes, count(*) AS n_keys, count(*) FILTER (WHERE n_loads >= 2) AS n_redelivered
  FROM (SELECT estacion, magnitud, punto_muestreo, ano, mes, count(DISTINCT loaded_at) AS n_loads
        FROM air_daily GROUP BY ALL) k
  GROUP BY 1, 2
),
distinct_rows AS (
  SELECT ano, mes, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM air_daily) d GROUP BY 1, 2
)
SELECT m.ano, m.mes, m.n_rows, k.n_keys, m.n_late, m.max_delay_days, k.n_redelivered,
       m.n_rows - d.n_distinct AS n_repeated
FROM per_month m JOIN per_key k USING (ano, mes) JOIN distinct_rows d USING (ano, mes)
