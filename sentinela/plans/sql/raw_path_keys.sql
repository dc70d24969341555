WITH p AS (
  SELECT DISTINCT path FROM raw_appends
), parts AS (
  SELECT path,
         regexp_full_match(path, '[^/]+/[0-9]+-[0-9]+\.csv') AS ok,
         regexp_extract(path, '^([^/]+)/([0-9]+)-([0-9]+)\.csv$', 1) AS d,
         TRY_CAST(regexp_extract(path, '^([^/]+)/([0-9]+)-([0-9]+)\.csv$', 2) AS INTEGER) AS c,
         TRY_CAST(regexp_extract(path, '^([^/]+)/([0-9]+)-([0-9]+)\.csv$', 3) AS INTEGER) AS y
  FROM p
)
SELECT path,
       CASE WHEN ok AND c IS NOT NULL AND y IS NOT NULL THEN d END AS disease,
       CASE WHEN ok AND c IS NOT NULL AND y IS NOT NULL THEN c END AS cod_municipio,
       CASE WHEN ok AND c IS NOT NULL AND y IS NOT NULL THEN y END AS year
FROM parts
