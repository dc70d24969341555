WITH
-- include: scope_lookup
SELECT cod_municipio, disease, cy, cw FROM _lookup WHERE NOT (cy = 2026 AND cw >= 46)
