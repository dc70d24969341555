WITH
-- include: report_records
SELECT DISTINCT cod_municipio, disease FROM collect_cursors
WHERE cod_municipio NOT IN (SELECT CAST(cod_municipio AS VARCHAR) FROM _report_places WHERE cod_municipio IS NOT NULL)
