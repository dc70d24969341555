WITH
-- include: scope_lookup
SELECT cod_municipio, disease, cy, cw, has_cursor FROM _lookup
