WITH fact AS (WITH geo AS (WITH g AS (
  SELECT cod_bar, coddis AS cod_dis, cod_dis_tx AS cod_dis_txt, num_bar, nombre AS nombre_barrio,
         nomdis AS nombre_distrito, TRY_CAST(replace(trim(area), ',', '.') AS DOUBLE) AS area_m2,
         regexp_replace(strip_accents(lower(trim(replace(nombre, chr(160), ' ')))), '[^\x00-\x7F]', '', 'g') AS nombre_barrio_norm,
         regexp_replace(strip_accents(lower(trim(replace(nomdis, chr(160), ' ')))), '[^\x00-\x7F]', '', 'g') AS nombre_distrito_norm
  FROM zone_areas
)
SELECT 'BARRIO_' || lpad(CAST(cod_bar AS VARCHAR), 3, '0') AS id_geografia, cod_bar, cod_dis, cod_dis_txt,
       nombre_barrio, nombre_distrito, num_bar, area_m2, area_m2 / 1000000 AS area_km2, area_m2 / 10000 AS area_ha,
       area_m2 / sum(area_m2) OVER () AS pct_area_madrid, nombre_barrio_norm, nombre_distrito_norm,
       nombre_barrio_norm || '_' || CAST(cod_dis AS VARCHAR) AS key_join_nombre,
       lpad(CAST(cod_dis AS VARCHAR), 2, '0') || '_' || lpad(CAST(cod_bar AS VARCHAR), 3, '0') AS key_distrito_barrio
FROM g),
cal AS (SELECT CAST(strftime(d, '%Y%m') AS INTEGER) AS id_tiempo, year(d) AS anio, month(d) AS mes
        FROM (SELECT unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS d) c),
no2 AS (WITH st AS (WITH sites AS (
  SELECT estacion, count(DISTINCT site) AS n_sites, min(site) AS id_estacion_site
  FROM (SELECT estacion, nullif(trim(split_part(punto_muestreo, '_', 1)), '') AS site FROM air_daily) s
  WHERE site IS NOT NULL GROUP BY estacion
)
SELECT s.id_estacion_site, a.estacion, trim(a.situacion) AS situacion, coalesce(a.nombre_estacion, '') AS nombre_estacion,
       TRY_CAST(replace(trim(a.lat), ',', '.') AS DOUBLE) AS lat, TRY_CAST(replace(trim(a.lon), ',', '.') AS DOUBLE) AS lon,
       TRY_CAST(trim(a.cod_dis) AS INTEGER) AS cod_dis, TRY_CAST(trim(a.cod_bar) AS INTEGER) AS cod_bar,
       trim(a.nombre_barrio) AS nombre_barrio, trim(a.nombre_distrito) AS nombre_distrito,
       coalesce(a.fecha_extraccion, CAST(current_date AS VARCHAR)) AS fecha_extraccion
FROM air_stations a LEFT JOIN sites s USING (estacion)
WHERE lower(trim(a.situacion)) = 'alta'),
cur AS (
  SELECT DISTINCT * EXCLUDE (_latest) FROM (
    SELECT *, max(loaded_at) OVER (PARTITION BY estacion, magnitud, punto_muestreo, ano, mes) AS _latest
    FROM air_daily WHERE magnitud = 8 AND ano IN (2025, 2026)) t
  WHERE loaded_at = _latest
),
days AS (
  SELECT trim(split_part(punto_muestreo, '_', 1)) AS site, estacion, ano, mes,
         unnest([d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16, d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29, d30, d31]) AS valor, unnest([v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, v29, v30, v31]) AS flag
  FROM cur
),
sm AS (
  SELECT site, estacion, ano, mes, avg(valor) AS m, count(*) AS n
  FROM days WHERE trim(flag) = 'V' AND valor IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT st.cod_bar, st.cod_dis, st.nombre_barrio, st.nombre_distrito, sm.ano * 100 + sm.mes AS id_tiempo,
       avg(sm.m) AS no2_media_mes_barrio, sum(sm.n) AS dias_validos_total, count(DISTINCT sm.site) AS n_estaciones,
       sum(sm.m * sm.n) / sum(sm.n) AS no2_media_mes_barrio_weighted, sm.ano, sm.mes, current_date AS fecha_pipeline
FROM sm JOIN (SELECT DISTINCT id_estacion_site, cod_bar, cod_dis, nombre_barrio, nombre_distrito FROM st) AS st
  ON st.id_estacion_site = sm.site
GROUP BY st.cod_bar, st.cod_dis, st.nombre_barrio, st.nombre_distrito, sm.ano, sm.mes),
traf AS (WITH body AS (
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
),
belts AS (
  SELECT ano * 100 + mes AS id_tiempo, ano, mes, 'Exterior_M40' AS cinturon, outer_ AS trafico FROM body
  UNION ALL
  SELECT ano * 100 + mes, ano, mes, 'Interior_M40', total - outer_ FROM body
)
SELECT w.cod_bar, w.cod_dis, w.nombre_barrio, w.nombre_distrito, b.id_tiempo,
       sum(w.peso_area * b.trafico) AS trafico_medio_laborable,
       count(DISTINCT w.cinturon) AS n_cinturones, b.ano, b.mes, current_date AS fecha_pipeline
FROM belt_weights w JOIN belts b ON b.cinturon = w.cinturon
WHERE b.id_tiempo BETWEEN 202501 AND 202512
GROUP BY w.cod_bar, w.cod_dis, w.nombre_barrio, w.nombre_distrito, b.id_tiempo, b.ano, b.mes),
house AS (WITH rows_ AS (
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
FROM j),
demo AS (WITH g AS (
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
GROUP BY t.distrito_id, t.nombre_barrio, zk.cod_barrio),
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
chg AS (WITH s AS (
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
SELECT TRY_CAST(trim(z.cod_bar) AS INTEGER) AS cod_bar, no_equipos AS numero_equipos,
       CASE WHEN len(power) > 0 THEN list_sum(power) END AS potencia_total_kw,
       CASE WHEN len(power) > 0 THEN list_max(power) END AS potencia_max_kw
FROM dim LEFT JOIN zones z ON trim(regexp_replace(strip_accents(upper(trim(replace(z.nombre, chr(160), ' ')))), '\s+', ' ', 'g')) = trim(regexp_replace(strip_accents(upper(trim(replace(dim.barrio, chr(160), ' ')))), '\s+', ' ', 'g')) AND trim(regexp_replace(strip_accents(upper(trim(replace(z.nomdis, chr(160), ' ')))), '\s+', ' ', 'g')) = trim(regexp_replace(strip_accents(upper(trim(replace(dim.distrito, chr(160), ' ')))), '\s+', ' ', 'g'))),
demo_z AS (SELECT cod_barrio, avg(media) AS renta_media_hogar, avg(indice_de_envejecimiento) AS indice_envejecimiento,
                  avg(indice_de_juventud) AS indice_juventud, avg(indice_de_dependencia) AS indice_dependencia
           FROM demo GROUP BY 1),
veh_z AS (SELECT cod_barrio, sum(total_vehiculos) AS total_vehiculos, sum(vehiculos_eco) AS vehiculos_eco,
                 sum(vehiculos_cero) AS vehiculos_cero, sum(vehiculos_electricos) AS vehiculos_electricos,
                 avg(pct_eco) AS pct_eco, avg(pct_cero) AS pct_cero, avg(pct_electricos) AS pct_electricos
          FROM veh WHERE cod_barrio <> 0 GROUP BY 1),
chg_z AS (SELECT cod_bar, count(*) AS num_puntos_recarga, sum(numero_equipos) AS total_equipos_recarga,
                 sum(potencia_total_kw) AS potencia_total_kw, max(potencia_max_kw) AS potencia_max_kw
          FROM chg WHERE cod_bar IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY g.cod_bar, c.id_tiempo) AS id_fact,
       CAST(g.cod_bar AS BIGINT) AS fk_cod_bar, g.cod_dis AS fk_cod_dis, c.id_tiempo AS fk_id_tiempo,
       g.nombre_barrio, g.nombre_distrito, c.anio, c.mes,
       n.no2_media_mes_barrio, n.no2_media_mes_barrio_weighted, n.dias_validos_total AS dias_validos_no2,
       n.n_estaciones AS n_estaciones_no2, t.trafico_medio_laborable, t.n_cinturones,
       h.viv_total, h.viv_principal, h.viv_alquiler, h.viv_propiedad, h.pct_alquiler_principal,
       h.pct_propiedad_principal, d.renta_media_hogar, d.indice_envejecimiento, d.indice_juventud,
       d.indice_dependencia, v.total_vehiculos, v.vehiculos_eco, v.vehiculos_cero, v.vehiculos_electricos,
       v.pct_eco, v.pct_cero, v.pct_electricos, k.num_puntos_recarga, k.total_equipos_recarga,
       k.potencia_total_kw, k.potencia_max_kw, CAST(NULL AS DOUBLE) AS scoring_final_prioridad
FROM geo g CROSS JOIN cal c
LEFT JOIN no2 n ON n.cod_bar = g.cod_bar AND n.id_tiempo = c.id_tiempo
LEFT JOIN traf t ON t.cod_bar = g.cod_bar AND t.id_tiempo = c.id_tiempo
LEFT JOIN house h ON h.cod_bar = g.cod_bar
LEFT JOIN demo_z d ON d.cod_barrio = g.cod_bar
LEFT JOIN veh_z v ON v.cod_barrio = g.cod_bar
LEFT JOIN chg_z k ON k.cod_bar = g.cod_bar),
x AS (
  SELECT id_fact, fk_cod_bar, fk_cod_dis, fk_id_tiempo, anio, mes,
         CAST(vehiculos_eco + vehiculos_cero AS DOUBLE) AS x_demand,
         pct_alquiler_principal AS x_rental,
         renta_media_hogar AS x_income,
         trafico_medio_laborable AS x_traffic,
         indice_juventud AS x_youth,
         CAST(coalesce(num_puntos_recarga, 0) AS DOUBLE) AS x_chargers,
         no2_media_mes_barrio AS x_no2
  FROM fact
),
b AS (
  SELECT *,
         min(x_demand) OVER w AS lo_demand, max(x_demand) OVER w AS hi_demand,
         min(x_rental) OVER w AS lo_rental, max(x_rental) OVER w AS hi_rental,
         min(x_income) OVER w AS lo_income, max(x_income) OVER w AS hi_income,
         min(x_traffic) OVER w AS lo_traffic, max(x_traffic) OVER w AS hi_traffic,
         min(x_youth) OVER w AS lo_youth, max(x_youth) OVER w AS hi_youth,
         min(x_chargers) OVER w AS lo_chargers, max(x_chargers) OVER w AS hi_chargers,
         min(x_no2) OVER w AS lo_no2, max(x_no2) OVER w AS hi_no2
  FROM x WINDOW w AS (PARTITION BY fk_id_tiempo)
),
s AS (
  SELECT *,
         CASE WHEN x_demand IS NULL THEN NULL WHEN hi_demand = lo_demand THEN 0.5 ELSE (x_demand - lo_demand) / (hi_demand - lo_demand) END AS s_demand,
         CASE WHEN x_rental IS NULL THEN NULL WHEN hi_rental = lo_rental THEN 0.5 ELSE (x_rental - lo_rental) / (hi_rental - lo_rental) END AS s_rental,
         CASE WHEN x_income IS NULL THEN NULL WHEN hi_income = lo_income THEN 0.5 ELSE (x_income - lo_income) / (hi_income - lo_income) END AS s_income,
         CASE WHEN x_traffic IS NULL THEN NULL WHEN hi_traffic = lo_traffic THEN 0.5 ELSE (x_traffic - lo_traffic) / (hi_traffic - lo_traffic) END AS s_traffic,
         CASE WHEN x_youth IS NULL THEN NULL WHEN hi_youth = lo_youth THEN 0.5 ELSE (x_youth - lo_youth) / (hi_youth - lo_youth) END AS s_youth,
         (1 - CASE WHEN x_chargers IS NULL THEN NULL WHEN hi_chargers = lo_chargers THEN 0.5 ELSE (x_chargers - lo_chargers) / (hi_chargers - lo_chargers) END) AS s_chargers,
         CASE WHEN x_no2 IS NULL THEN NULL WHEN hi_no2 = lo_no2 THEN 0.5 ELSE (x_no2 - lo_no2) / (hi_no2 - lo_no2) END AS s_no2
  FROM b
),
scores AS (
  SELECT id_fact, fk_cod_bar, fk_cod_dis, fk_id_tiempo, anio, mes,
         100.0 * (coalesce(s_demand, 0) + coalesce(s_rental, 0) + coalesce(s_income, 0) + coalesce(s_traffic, 0) + coalesce(s_youth, 0) + coalesce(s_chargers, 0)) / nullif((CASE WHEN s_demand IS NULL THEN 0 ELSE 1 END) + (CASE WHEN s_rental IS NULL THEN 0 ELSE 1 END) + (CASE WHEN s_income IS NULL THEN 0 ELSE 1 END) + (CASE WHEN s_traffic IS NULL THEN 0 ELSE 1 END) + (CASE WHEN s_youth IS NULL THEN 0 ELSE 1 END) + (CASE WHEN s_chargers IS NULL THEN 0 ELSE 1 END), 0) AS scoring_final_prioridad,
         100.0 * (coalesce(s_demand, 0) + coalesce(s_rental, 0) + coalesce(s_income, 0) + coalesce(s_traffic, 0) + coalesce(s_youth, 0) + coalesce(s_chargers, 0) + coalesce(s_no2, 0)) / nullif((CASE WHEN s_demand IS NULL THEN 0 ELSE 1 END) + (CASE WHEN s_rental IS NULL THEN 0 ELSE 1 END) + (CASE WHEN s_income IS NULL THEN 0 ELSE 1 END) + (CASE WHEN s_traffic IS NULL THEN 0 ELSE 1 END) + (CASE WHEN s_youth IS NULL THEN 0 ELSE 1 END) + (CASE WHEN s_chargers IS NULL THEN 0 ELSE 1 END) + (CASE WHEN s_no2 IS NULL THEN 0 ELSE 1 END), 0) AS scoring_con_no2
  FROM s
)
SELECT id_fact, fk_cod_bar, fk_cod_dis, fk_id_tiempo, anio, mes, scoring_final_prioridad, scoring_con_no2 FROM scores
