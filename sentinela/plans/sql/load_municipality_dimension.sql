WITH
-- include: dimension_records
SELECT cod_uf, uf, cod_municipio, municipio FROM typed WHERE n_fields >= n_names AND cod_municipio IS NOT NULL
