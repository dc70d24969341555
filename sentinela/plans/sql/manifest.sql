-- include: latest_cursor
,
-- include: raw_paths
,
_manifest AS (
  SELECT p.path, p.disease, p.place AS cod_municipio, p.year
  FROM _raw_paths p
  JOIN _latest_cursor c ON c.disease = p.disease AND c.cod_municipio = p.place
  WHERE c.y IS NOT NULL AND c.w IS NOT NULL AND (c.y < 2026 OR (c.y = 2026 AND c.w <= 45))
    AND p.year IS NOT NULL AND p.year <= c.y
)
