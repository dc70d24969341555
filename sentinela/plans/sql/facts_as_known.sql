WITH
-- include: raw_rows
, landed AS (
  SELECT * FROM raw_rows WHERE id IS NOT NULL
), moments AS (
  SELECT DISTINCT disease, id, line_at AS moment FROM landed
), states AS (
  -- at each moment, the best of all rows landed by then
  SELECT m.moment, r.* FROM moments m JOIN landed r ON r.disease = m.disease AND r.id = m.id AND r.line_at <= m.moment
  QUALIFY row_number() OVER (PARTITION BY m.disease, m.id, m.moment ORDER BY r.versao_modelo DESC NULLS LAST, r.line_at DESC, r.line_no DESC, r.path DESC) = 1
), described AS (
  SELECT *, CAST(row("data_ini_SE", "SE", "casos_est", "cases_est_min", "cases_est_max", "casos", "p_rt1", "p_inc100k", "Localidade_id", "nivel", "versao_modelo", "tweet", "Rt", "pop", "tempmin", "umidmax", "receptivo", "transmissao", "nivel_inc", "umidmed", "umidmin", "tempmed", "tempmax", "casprov", "casprov_est", "casprov_est_min", "casprov_est_max", "casconf", "notif_accum_year") AS VARCHAR) AS state
  FROM states
), spells AS (
  SELECT * FROM described QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY disease, id ORDER BY moment)
)
SELECT "data_ini_SE", "SE", "casos_est", "cases_est_min", "cases_est_max", "casos", "p_rt1", "p_inc100k", "Localidade_id", "nivel", "id", "versao_modelo", "tweet", "Rt", "pop", "tempmin", "umidmax", "receptivo", "transmissao", "nivel_inc", "umidmed", "umidmin", "tempmed", "tempmax", "casprov", "casprov_est", "casprov_est_min", "casprov_est_max", "casconf", "notif_accum_year", disease,
       moment AS valid_from, lead(moment) OVER (PARTITION BY disease, id ORDER BY moment) AS valid_to
FROM spells
