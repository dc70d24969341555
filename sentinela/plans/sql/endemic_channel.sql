WITH
-- include: raw_updates
, f AS (
  SELECT disease, CAST(id // 1000000 AS INTEGER) AS cod_municipio, CAST(id % 100 AS INTEGER) AS week, id // 100 % 10000 AS y, casos_est
  FROM _updates WHERE casos_est IS NOT NULL
), past AS (
  SELECT disease, cod_municipio, week, quantile_cont(CAST(casos_est AS DOUBLE), [0.25, 0.5, 0.75]) AS q
  FROM f WHERE y BETWEEN 2021 AND 2025 GROUP BY ALL HAVING count(*) >= 3
)
SELECT f.disease, f.cod_municipio, f.week, f.casos_est, q[1] AS q1, q[2] AS median, q[3] AS q3,
       CASE WHEN casos_est <= q[1] THEN 'success' WHEN casos_est <= q[2] THEN 'safety'
            WHEN casos_est <= q[3] THEN 'alert' ELSE 'epidemic' END AS zone
FROM f JOIN past USING (disease, cod_municipio, week) WHERE y = 2026
