WITH
-- include: raw_updates
, active AS (
  SELECT disease, CAST(id // 1000000 AS INTEGER) AS cod_municipio, CAST(id % 1000000 AS INTEGER) AS yw, CAST(casos_est AS DOUBLE) AS casos_est,
         -- weeks before the year (2020 and 2025 have 53), plus the week
         (id // 100 % 10000) * 52 + CASE WHEN id // 100 % 10000 > 2020 THEN 1 ELSE 0 END + CASE WHEN id // 100 % 10000 > 2025 THEN 1 ELSE 0 END + id % 100 AS n
  FROM _updates WHERE transmissao > 0
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY disease, cod_municipio ORDER BY n) AS run FROM active
)
SELECT disease, cod_municipio, min(yw) AS first_week, max(yw) AS last_week, CAST(count(*) AS INTEGER) AS n_weeks,
       sum(casos_est) AS casos_est, arg_max(yw, (casos_est, -n)) FILTER (casos_est IS NOT NULL) AS peak_week
FROM runs GROUP BY disease, cod_municipio, run
