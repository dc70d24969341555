WITH
-- include: raw_rows
SELECT disease, id, count(*) AS n_rows, count(DISTINCT versao_modelo) AS n_versions
FROM raw_rows WHERE id IS NOT NULL GROUP BY disease, id HAVING count(*) >= 2
