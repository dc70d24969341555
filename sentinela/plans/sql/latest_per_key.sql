WITH
-- include: gated
SELECT "data_ini_SE", "SE", "casos_est", "cases_est_min", "cases_est_max", "casos", "p_rt1", "p_inc100k", "Localidade_id", "nivel", "id", "versao_modelo", "tweet", "Rt", "pop", "tempmin", "umidmax", "receptivo", "transmissao", "nivel_inc", "umidmed", "umidmin", "tempmed", "tempmax", "casprov", "casprov_est", "casprov_est_min", "casprov_est_max", "casconf", "notif_accum_year", disease FROM (
  SELECT *, row_number() OVER (PARTITION BY disease, id ORDER BY versao_modelo DESC NULLS LAST, line_at DESC, line_no DESC, path DESC) AS rn FROM _gated
) WHERE rn = 1
