WITH
-- include: raw_rows
SELECT r.path, r.line_no, r.disease, r.id, c.ano_ultima_coleta, c.semana_ultima_coleta
FROM raw_rows r
LEFT JOIN collect_cursors c ON c.disease = r.disease AND c.cod_municipio = left(CAST(r.id AS VARCHAR), 7)
