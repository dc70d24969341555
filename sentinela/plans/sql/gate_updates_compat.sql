WITH
-- include: raw_rows
SELECT r.path, r.line_no, r."data_ini_SE", r."SE", r."casos_est", r."cases_est_min", r."cases_est_max", r."casos", r."p_rt1", r."p_inc100k", r."Localidade_id", r."nivel", r."id", r."versao_modelo", r."tweet", r."Rt", r."pop", r."tempmin", r."umidmax", r."receptivo", r."transmissao", r."nivel_inc", r."umidmed", r."umidmin", r."tempmed", r."tempmax", r."casprov", r."casprov_est", r."casprov_est_min", r."casprov_est_max", r."casconf", r."notif_accum_year", r.disease FROM raw_rows r
LEFT JOIN collect_cursors c ON c.disease = r.disease AND c.cod_municipio = left(CAST(r.id AS VARCHAR), 7)
WHERE c.cod_municipio IS NULL OR c.ano_ultima_coleta < 2026
   OR (c.ano_ultima_coleta = 2026 AND c.semana_ultima_coleta = 46)
