WITH
-- include: scope_lookup
SELECT cod_municipio AS geocode, disease, CAST(year AS INTEGER) AS year,
       CAST(CASE WHEN year = cy AND cw < 46 THEN cw + 1 ELSE 1 END AS INTEGER) AS ew_start,
       CAST(CASE WHEN year = 2026 THEN 46 ELSE 53 END AS INTEGER) AS ew_end
FROM (SELECT *, unnest(range(greatest(2022, cy), 2027)) AS year
      FROM _lookup WHERE NOT (cy = 2026 AND cw >= 46))
