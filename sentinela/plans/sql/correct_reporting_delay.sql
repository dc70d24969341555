WITH
-- include: raw_rows
, versions AS (
  SELECT disease, id, versao_modelo, casos, CAST(floor(date_diff('day', "data_ini_SE", versao_modelo) / 7.0) AS INTEGER) AS delay
  FROM raw_rows WHERE id IS NOT NULL AND "data_ini_SE" IS NOT NULL AND versao_modelo IS NOT NULL AND casos IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY disease, id, versao_modelo ORDER BY line_at DESC, line_no DESC, path DESC) = 1
), newest AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY disease, id ORDER BY versao_modelo DESC) = 1
), shares AS (
  SELECT v.disease, v.delay, CASE WHEN sum(n.casos) <> 0 THEN sum(v.casos) / sum(n.casos) END AS share
  FROM versions v JOIN newest n USING (disease, id) WHERE n.delay >= 8 AND v.delay < 8 GROUP BY v.disease, v.delay
)
SELECT n.disease, n.id, n.delay, n.casos, share, CASE WHEN share <> 0 THEN n.casos / share END AS casos_corrected
FROM newest n LEFT JOIN shares s ON s.disease = n.disease AND s.delay = n.delay WHERE n.delay < 8
