WITH
-- include: raw_updates
,
-- include: dimension_records
, names AS (
  SELECT cod_municipio, nfc_normalize(trim(municipio)) AS municipio, nfc_normalize(trim(uf)) AS uf
  FROM typed WHERE n_fields >= n_names AND cod_municipio IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cod_municipio ORDER BY file_name, line_no) = 1
), places AS (
  SELECT cod_municipio FROM names UNION SELECT id // 1000000 FROM _updates
), weeks AS (
  SELECT y * 100 + w AS "SE" FROM range(1990, 2100) a(y), range(1, 54) b(w)
  WHERE (w < 53 OR y IN (2020, 2025)) AND y * 100 + w BETWEEN (SELECT min(id % 1000000) FROM _updates) AND (SELECT max(id % 1000000) FROM _updates)
)
SELECT CAST(p.cod_municipio AS INTEGER) AS cod_municipio, any_value(n.municipio) AS municipio, any_value(n.uf) AS uf, CAST(w."SE" AS INTEGER) AS "SE",
       max(casos_est) FILTER (disease = 'dengue') AS dengue_casos_est, max("Rt") FILTER (disease = 'dengue') AS dengue_Rt, max(nivel) FILTER (disease = 'dengue') AS dengue_nivel,
       max(casos_est) FILTER (disease = 'zika') AS zika_casos_est, max("Rt") FILTER (disease = 'zika') AS zika_Rt, max(nivel) FILTER (disease = 'zika') AS zika_nivel,
       max(casos_est) FILTER (disease = 'chikungunya') AS chikungunya_casos_est, max("Rt") FILTER (disease = 'chikungunya') AS chikungunya_Rt, max(nivel) FILTER (disease = 'chikungunya') AS chikungunya_nivel
FROM places p CROSS JOIN weeks w LEFT JOIN names n ON n.cod_municipio = p.cod_municipio
LEFT JOIN _updates u ON u.id = p.cod_municipio * 1000000 + w."SE"
GROUP BY p.cod_municipio, w."SE"
