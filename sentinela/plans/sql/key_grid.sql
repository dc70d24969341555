WITH
-- include: scope_lookup
SELECT cod_municipio, disease FROM _keys
