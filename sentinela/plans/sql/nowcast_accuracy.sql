WITH
-- include: raw_rows
, versions AS (
  SELECT *, CAST(floor(date_diff('day', "data_ini_SE", versao_modelo) / 7.0) AS INTEGER) AS delay
  FROM raw_rows WHERE id IS NOT NULL AND "data_ini_SE" IS NOT NULL AND versao_modelo IS NOT NULL AND casos IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY disease, id, versao_modelo ORDER BY line_at DESC, line_no DESC, path DESC) = 1
), newest AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY disease, id ORDER BY versao_modelo DESC) = 1
)
SELECT v.disease, v.delay, count(*) AS n_versions,
       avg(CASE WHEN n.casos BETWEEN v.cases_est_min AND v.cases_est_max THEN 1 ELSE 0 END) AS covered,
       avg(abs(CAST(v.casos_est AS DOUBLE) - n.casos)) AS error_estimate, avg(abs(v.casos - n.casos)) AS error_count
FROM versions v JOIN newest n USING (disease, id)
WHERE n.delay >= 8 AND v.delay < 8 AND v.casos_est IS NOT NULL AND v.cases_est_min IS NOT NULL AND v.cases_est_max IS NOT NULL
GROUP BY v.disease, v.delay
