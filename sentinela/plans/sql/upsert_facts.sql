WITH
-- include: raw_updates
SELECT "data_ini_SE", "SE", "casos_est", "cases_est_min", "cases_est_max", "casos", "p_rt1", "p_inc100k", "Localidade_id", "nivel", "id", "versao_modelo", "tweet", "Rt", "pop", "tempmin", "umidmax", "receptivo", "transmissao", "nivel_inc", "umidmed", "umidmin", "tempmed", "tempmax", "casprov", "casprov_est", "casprov_est_min", "casprov_est_max", "casconf", "notif_accum_year", disease FROM case_weeks c
WHERE NOT EXISTS (SELECT 1 FROM _updates u WHERE u.disease = c.disease AND u.id = c.id)
UNION ALL
SELECT "data_ini_SE", "SE", "casos_est", "cases_est_min", "cases_est_max", "casos", "p_rt1", "p_inc100k", "Localidade_id", "nivel", "id", "versao_modelo", "tweet", "Rt", "pop", "tempmin", "umidmax", "receptivo", "transmissao", "nivel_inc", "umidmed", "umidmin", "tempmed", "tempmax", "casprov", "casprov_est", "casprov_est_min", "casprov_est_max", "casconf", "notif_accum_year", disease FROM _updates
