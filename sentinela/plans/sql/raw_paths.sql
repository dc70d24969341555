-- Distinct raw file paths with their disease, place text and year.
_raw_paths AS (
  SELECT path, split_part(path, '/', 1) AS disease,
         NULLIF(regexp_extract(path, '^([^/]+)/([0-9]+)-([0-9]+)\.csv$', 2), '') AS place,
         TRY_CAST(NULLIF(regexp_extract(path, '^([^/]+)/([0-9]+)-([0-9]+)\.csv$', 3), '') AS INTEGER) AS year
  FROM (SELECT DISTINCT path FROM raw_appends)
)
