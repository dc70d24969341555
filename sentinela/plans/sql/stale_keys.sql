WITH
-- include: scope_lookup
SELECT cod_municipio, disease, cy, cw FROM _lookup WHERE cy < 2026 OR (cy = 2026 AND cw < 45)
