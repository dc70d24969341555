WITH
-- include: scope_lookup
, grid AS (
  SELECT d.disease, o.outcome
  FROM (VALUES ('dengue'), ('zika'), ('chikungunya')) d(disease)
  CROSS JOIN (VALUES ('up_to_date'), ('collected'), ('bad_status'), ('error')) o(outcome)
),
counts AS (
  SELECT disease, 'up_to_date' AS outcome, count(*) AS n FROM _lookup
  WHERE has_cursor AND NOT (cy < 2026 OR (cy = 2026 AND cw < 45)) GROUP BY disease
  UNION ALL
  SELECT disease, CASE WHEN status IS NULL THEN 'error' WHEN status = 200 THEN 'collected' ELSE 'bad_status' END, count(*)
  FROM fetch_responses GROUP BY 1, 2
)
SELECT g.disease, g.outcome, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c ON c.disease = g.disease AND c.outcome = g.outcome
