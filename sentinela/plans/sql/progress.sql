-- Per key: greatest proposal of its runs (a run: same key and day, in time
-- order; proposes its last success before its first failure).
r AS (
  SELECT geocode, disease, CAST(requested_at AS DATE) AS day,
         coalesce(status = 200, false) AS ok,
         TRY_CAST(ey_start AS INTEGER) AS year, TRY_CAST(ew_end AS INTEGER) AS week,
         row_number() OVER (PARTITION BY geocode, disease, CAST(requested_at AS DATE)
                            ORDER BY requested_at, request_id) AS pos
  FROM fetch_responses
),
f AS (
  SELECT *, min(CASE WHEN NOT ok THEN pos END) OVER (PARTITION BY geocode, disease, day) AS first_fail FROM r
),
run_best AS (
  SELECT geocode, disease, day, arg_max(year, pos) AS year, arg_max(week, pos) AS week
  FROM f WHERE ok AND (first_fail IS NULL OR pos < first_fail)
  GROUP BY geocode, disease, day
),
_progress AS (
  SELECT geocode, disease, year, week FROM (
    SELECT *, row_number() OVER (PARTITION BY geocode, disease ORDER BY year DESC NULLS LAST, week DESC NULLS LAST) AS rn
    FROM run_best
  ) WHERE rn = 1
)
