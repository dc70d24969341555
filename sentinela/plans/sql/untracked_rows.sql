WITH
-- include: raw_rows
SELECT r.path, r.line_no, r.disease, r.id FROM raw_rows r
WHERE NOT EXISTS (SELECT 1 FROM collect_cursors c
                  WHERE c.disease = r.disease AND c.cod_municipio = left(CAST(r.id AS VARCHAR), 7))
