WITH
_answers AS (
  SELECT request_id, disease, requested_at, unnest(string_split(body, chr(10))) AS piece,
         unnest(range(1, len(string_split(body, chr(10))) + 1)) AS line_no
  FROM fetch_responses WHERE status = 200
),
-- The parser takes path and line_at along; here they carry the answer's keys.
_all_lines AS (
  SELECT disease || '/' || request_id AS path, CAST(line_no AS INTEGER) AS line_no, requested_at AS line_at,
         CASE WHEN suffix(piece, chr(13)) THEN left(piece, length(piece) - 1) ELSE piece END AS line
  FROM _answers
),
-- include: parse_lines
, _arrived AS (
  SELECT * FROM (
    SELECT disease, id, "data_ini_SE" AS start, casos_est,
           row_number() OVER (PARTITION BY disease, id ORDER BY versao_modelo DESC NULLS LAST, line_at DESC,
                              CAST(split_part(path, '/', 2) AS BIGINT) DESC, line_no DESC) AS n
    FROM raw_rows WHERE id IS NOT NULL AND "data_ini_SE" IS NOT NULL AND casos_est IS NOT NULL
  ) WHERE n = 1
),
_history AS (
  SELECT * FROM (
    SELECT disease, id, "data_ini_SE" AS start, casos_est,
           row_number() OVER (PARTITION BY disease, id ORDER BY versao_modelo DESC NULLS LAST, casos_est DESC, "data_ini_SE" DESC) AS n
    FROM case_weeks WHERE id IS NOT NULL AND "data_ini_SE" IS NOT NULL AND casos_est IS NOT NULL
  ) WHERE n = 1
)
SELECT a.disease, a.id, a.casos_est, avg(CAST(h.casos_est AS DOUBLE)) AS baseline,
       CAST(a.casos_est AS DOUBLE) > 2 * avg(CAST(h.casos_est AS DOUBLE)) AS surge
FROM _arrived a
LEFT JOIN _history h ON h.disease = a.disease AND left(CAST(h.id AS VARCHAR), 7) = left(CAST(a.id AS VARCHAR), 7)
  AND a.start - h.start BETWEEN 7 AND 28
GROUP BY a.disease, a.id, a.casos_est
