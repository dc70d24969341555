WITH
-- include: scope_lookup
, _full_plan AS (
  SELECT k.cod_municipio AS geocode, k.disease, CAST(y.year AS INTEGER) AS year, 1 AS ew_start,
         CAST(CASE WHEN y.year = 2026 THEN 45 ELSE l.n_weeks END AS INTEGER) AS ew_end
  FROM _keys k CROSS JOIN range(2022, 2027) y(year) JOIN _years_len l ON l.year = y.year
),
-- Each planned request answered by the recorded answer with the same
-- geocode, disease and year sent last; a key's proposal is (year, last week
-- asked) of its last success, in year order, before its first failure.
_answers AS (
  SELECT pl.geocode, pl.disease, pl.year, pl.ew_end, coalesce(a.status = 200, false) AS ok
  FROM _full_plan pl
  LEFT JOIN (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY geocode, disease, ey_start ORDER BY requested_at DESC, request_id DESC) AS rn
      FROM service_history
    ) WHERE rn = 1
  ) a ON a.geocode = pl.geocode AND a.disease = pl.disease AND a.ey_start = CAST(pl.year AS VARCHAR)
),
_first_fail AS (SELECT geocode, disease, min(year) AS fy FROM _answers WHERE NOT ok GROUP BY geocode, disease),
_run_progress AS (
  SELECT a.geocode, a.disease, max(a.year) AS year, arg_max(a.ew_end, a.year) AS week
  FROM _answers a LEFT JOIN _first_fail f ON f.geocode = a.geocode AND f.disease = a.disease
  WHERE a.ok AND (f.fy IS NULL OR a.year < f.fy)
  GROUP BY a.geocode, a.disease
)
SELECT CAST(geocode AS VARCHAR) AS cod_municipio, disease, year AS ano_ultima_coleta, week AS semana_ultima_coleta,
       TIMESTAMP '2026-11-18 06:00:00' AS data_ultima_coleta
FROM _run_progress
