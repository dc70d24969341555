WITH
-- include: report_records
, places AS (
  SELECT cod_municipio, TRY_CAST(r.fields[1] AS INTEGER) AS state, TRY_CAST(r.fields[3] AS INTEGER) AS intermediate, TRY_CAST(r.fields[5] AS INTEGER) AS immediate
  FROM _report_places p JOIN _report_records r USING (file_name, line_no)
  WHERE cod_municipio IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cod_municipio ORDER BY file_name, line_no) = 1
), facts AS (
  SELECT *, CAST(left(CAST(id AS VARCHAR), 7) AS INTEGER) AS cod_municipio FROM case_weeks
  WHERE id IS NOT NULL AND "SE" IS NOT NULL AND casos_est IS NOT NULL AND pop IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY disease, id ORDER BY versao_modelo DESC NULLS LAST, casos_est DESC, pop DESC) = 1
), levels AS (
  SELECT 'country' AS level, 0 AS region_code, * FROM facts
  UNION ALL SELECT 'state', state, f.* FROM facts f JOIN places USING (cod_municipio)
  UNION ALL SELECT 'intermediate', intermediate, f.* FROM facts f JOIN places USING (cod_municipio)
  UNION ALL SELECT 'immediate', immediate, f.* FROM facts f JOIN places USING (cod_municipio)
)
SELECT level, region_code, disease, "SE", count(DISTINCT cod_municipio) AS places,
       sum(CAST(casos_est AS DOUBLE)) AS casos_est, sum(CAST(pop AS DOUBLE)) AS pop,
       CASE WHEN sum(pop) <> 0 THEN 100000 * sum(CAST(casos_est AS DOUBLE)) / sum(CAST(pop AS DOUBLE)) END AS inc100k
FROM levels WHERE region_code IS NOT NULL GROUP BY level, region_code, disease, "SE"
