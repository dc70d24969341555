WITH
-- include: report_records
SELECT cod_municipio FROM _report_places WHERE cod_uf = 31 AND cod_municipio IS NOT NULL
