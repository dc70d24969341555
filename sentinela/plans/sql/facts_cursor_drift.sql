WITH
-- include: latest_cursor
, f AS (
  SELECT left(CAST(id AS VARCHAR), 7) AS cod_municipio, disease, id, "SE"
  FROM case_weeks WHERE id IS NOT NULL
), j AS (
  SELECT f.*, c.cod_municipio IS NOT NULL AS has_cursor, c.y, c.w
  FROM f LEFT JOIN _latest_cursor c ON c.cod_municipio = f.cod_municipio AND c.disease = f.disease
), s AS (
  SELECT cod_municipio, disease, id, "SE",
         CASE WHEN NOT has_cursor THEN 'untracked'
              WHEN y IS NULL OR w IS NULL THEN 'incomplete'
              WHEN "SE" // 100 > y OR ("SE" // 100 = y AND "SE" % 100 > w) THEN 'ahead' END AS cursor_state
  FROM j
)
SELECT * FROM s WHERE cursor_state IS NOT NULL
