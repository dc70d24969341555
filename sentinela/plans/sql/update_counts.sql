WITH
-- include: gated
SELECT d.disease, CAST(count(g.disease) AS BIGINT) AS n
FROM (VALUES ('dengue'), ('zika'), ('chikungunya')) d(disease)
LEFT JOIN _gated g ON g.disease = d.disease
GROUP BY d.disease
