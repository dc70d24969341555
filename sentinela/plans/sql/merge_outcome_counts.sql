WITH
-- include: raw_updates
, per_key AS (
  SELECT u.disease, u.id, count(c.disease) AS n_target, bool_or(c."data_ini_SE" IS DISTINCT FROM u."data_ini_SE" OR c."SE" IS DISTINCT FROM u."SE" OR c."casos_est" IS DISTINCT FROM u."casos_est" OR c."cases_est_min" IS DISTINCT FROM u."cases_est_min" OR c."cases_est_max" IS DISTINCT FROM u."cases_est_max" OR c."casos" IS DISTINCT FROM u."casos" OR c."p_rt1" IS DISTINCT FROM u."p_rt1" OR c."p_inc100k" IS DISTINCT FROM u."p_inc100k" OR c."Localidade_id" IS DISTINCT FROM u."Localidade_id" OR c."nivel" IS DISTINCT FROM u."nivel" OR c."id" IS DISTINCT FROM u."id" OR c."versao_modelo" IS DISTINCT FROM u."versao_modelo" OR c."tweet" IS DISTINCT FROM u."tweet" OR c."Rt" IS DISTINCT FROM u."Rt" OR c."pop" IS DISTINCT FROM u."pop" OR c."tempmin" IS DISTINCT FROM u."tempmin" OR c."umidmax" IS DISTINCT FROM u."umidmax" OR c."receptivo" IS DISTINCT FROM u."receptivo" OR c."transmissao" IS DISTINCT FROM u."transmissao" OR c."nivel_inc" IS DISTINCT FROM u."nivel_inc" OR c."umidmed" IS DISTINCT FROM u."umidmed" OR c."umidmin" IS DISTINCT FROM u."umidmin" OR c."tempmed" IS DISTINCT FROM u."tempmed" OR c."tempmax" IS DISTINCT FROM u."tempmax" OR c."casprov" IS DISTINCT FROM u."casprov" OR c."casprov_est" IS DISTINCT FROM u."casprov_est" OR c."casprov_est_min" IS DISTINCT FROM u."casprov_est_min" OR c."casprov_est_max" IS DISTINCT FROM u."casprov_est_max" OR c."casconf" IS DISTINCT FROM u."casconf" OR c."notif_accum_year" IS DISTINCT FROM u."notif_accum_year") AS any_diff
  FROM _updates u LEFT JOIN case_weeks c ON c.disease = u.disease AND c.id = u.id
  GROUP BY u.disease, u.id
)
SELECT d.disease,
       CAST(count(CASE WHEN k.n_target = 0 THEN 1 END) AS BIGINT) AS inserted,
       CAST(count(CASE WHEN k.n_target > 0 AND k.any_diff THEN 1 END) AS BIGINT) AS updated,
       CAST(count(CASE WHEN k.n_target > 0 AND NOT k.any_diff THEN 1 END) AS BIGINT) AS unchanged
FROM (VALUES ('dengue'), ('zika'), ('chikungunya')) d(disease)
LEFT JOIN per_key k ON k.disease = d.disease
GROUP BY d.disease
