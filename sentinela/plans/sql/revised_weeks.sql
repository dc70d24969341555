WITH
-- include: raw_rows
, per_version AS (
  SELECT disease, id, versao_modelo, arg_max(casos, (line_at, line_no, path)) AS casos FROM (
    SELECT *, row_number() OVER (PARTITION BY disease, id, versao_modelo ORDER BY line_at DESC, line_no DESC, path DESC) AS rn
    FROM raw_rows WHERE id IS NOT NULL AND versao_modelo IS NOT NULL
  ) WHERE rn = 1 GROUP BY disease, id, versao_modelo
), per_key AS (
  SELECT disease, id, count(*) AS n, min(versao_modelo) AS first_version, max(versao_modelo) AS last_version
  FROM per_version GROUP BY disease, id
)
SELECT k.disease, k.id, k.first_version, k.last_version, f.casos AS casos_first, l.casos AS casos_last
FROM per_key k
JOIN per_version f ON f.disease = k.disease AND f.id = k.id AND f.versao_modelo = k.first_version
JOIN per_version l ON l.disease = k.disease AND l.id = k.id AND l.versao_modelo = k.last_version
WHERE k.n >= 2
