WITH
-- include: raw_rows
, best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY disease, id ORDER BY versao_modelo DESC NULLS LAST, line_at DESC, line_no DESC, path DESC) AS rn FROM raw_rows WHERE id IS NOT NULL
  ) WHERE rn = 1
), stored AS (
  SELECT disease, id, max(versao_modelo) AS v FROM case_weeks WHERE id IS NOT NULL GROUP BY disease, id
), winners AS (
  SELECT b.* FROM best b LEFT JOIN stored s ON s.disease = b.disease AND s.id = b.id
  WHERE s.id IS NULL OR NOT (s.v IS NOT NULL AND (b.versao_modelo IS NULL OR b.versao_modelo < s.v))
)
SELECT "data_ini_SE", "SE", "casos_est", "cases_est_min", "cases_est_max", "casos", "p_rt1", "p_inc100k", "Localidade_id", "nivel", "id", "versao_modelo", "tweet", "Rt", "pop", "tempmin", "umidmax", "receptivo", "transmissao", "nivel_inc", "umidmed", "umidmin", "tempmed", "tempmax", "casprov", "casprov_est", "casprov_est_min", "casprov_est_max", "casconf", "notif_accum_year", disease FROM case_weeks c
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.disease = c.disease AND w.id = c.id)
UNION ALL
SELECT "data_ini_SE", "SE", "casos_est", "cases_est_min", "cases_est_max", "casos", "p_rt1", "p_inc100k", "Localidade_id", "nivel", "id", "versao_modelo", "tweet", "Rt", "pop", "tempmin", "umidmax", "receptivo", "transmissao", "nivel_inc", "umidmed", "umidmin", "tempmed", "tempmax", "casprov", "casprov_est", "casprov_est_min", "casprov_est_max", "casconf", "notif_accum_year", disease FROM winners
