-- include: report_records
,
-- include: latest_cursor
,
-- State-31 keys with their cursor; a missing or incomplete one reads as (2022, 0).
_keys AS (
  SELECT p.cod_municipio, d.disease
  FROM (SELECT DISTINCT cod_municipio FROM _report_places WHERE cod_uf = 31 AND cod_municipio IS NOT NULL) p
  CROSS JOIN (VALUES ('dengue'), ('zika'), ('chikungunya')) d(disease)
),
_lookup AS (
  SELECT k.cod_municipio, k.disease,
         CAST(CASE WHEN c.y IS NOT NULL AND c.w IS NOT NULL THEN c.y ELSE 2022 END AS INTEGER) AS cy,
         CAST(CASE WHEN c.y IS NOT NULL AND c.w IS NOT NULL THEN c.w ELSE 0 END AS INTEGER) AS cw,
         coalesce(c.y IS NOT NULL AND c.w IS NOT NULL, false) AS has_cursor
  FROM _keys k
  LEFT JOIN _latest_cursor c ON c.cod_municipio = CAST(k.cod_municipio AS VARCHAR) AND c.disease = k.disease
),
-- Weeks in an epidemiological year: days between consecutive week-1 Sundays / 7.
_years_len AS (
  SELECT y AS year,
         CAST(date_diff('day',
              make_date(y, 1, 4) - CAST(dayofweek(make_date(y, 1, 4)) AS INTEGER),
              make_date(y + 1, 1, 4) - CAST(dayofweek(make_date(y + 1, 1, 4)) AS INTEGER)) / 7 AS INTEGER) AS n_weeks
  FROM range(1990, 2100) t(y)
),
_plan AS (
  SELECT s.cod_municipio AS geocode, s.disease, CAST(s.year AS INTEGER) AS year,
         CAST(CASE WHEN s.year = s.cy THEN s.cw + 1 ELSE 1 END AS INTEGER) AS ew_start,
         CAST(CASE WHEN s.year = 2026 THEN 45 ELSE l.n_weeks END AS INTEGER) AS ew_end
  FROM (SELECT *, unnest(range(greatest(2022, cy), 2027)) AS year
        FROM _lookup WHERE cy < 2026 OR (cy = 2026 AND cw < 45)) s
  JOIN _years_len l ON l.year = s.year
)
