-- include: raw_rows
,
-- include: latest_cursor
,
-- Rows with an id whose key has no cursor or a ready (non-null, <= (2026, 45)) one.
_gated AS (
  SELECT r.* FROM raw_rows r
  LEFT JOIN _latest_cursor c ON c.disease = r.disease AND c.cod_municipio = left(CAST(r.id AS VARCHAR), 7)
  WHERE r.id IS NOT NULL
    AND (c.cod_municipio IS NULL
         OR (c.y IS NOT NULL AND c.w IS NOT NULL AND (c.y < 2026 OR (c.y = 2026 AND c.w <= 45))))
)
