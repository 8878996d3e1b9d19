WITH g AS (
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
FROM g
