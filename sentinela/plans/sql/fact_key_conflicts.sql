WITH
-- include: raw_rows
, c AS (
  SELECT path, line_no, id, "SE",
         CAST(TRY_CAST(NULLIF(regexp_extract(path, '^([^/]+)/([0-9]+)-([0-9]+)\.csv$', 2), '') AS INTEGER) AS VARCHAR) AS file_place
  FROM raw_rows WHERE id IS NOT NULL
)
SELECT path, line_no, id, "SE",
       CASE WHEN file_place IS NOT NULL AND left(CAST(id AS VARCHAR), 7) <> file_place THEN 'place' ELSE 'week' END AS reason
FROM c
WHERE (file_place IS NOT NULL AND left(CAST(id AS VARCHAR), 7) <> file_place)
   OR ("SE" IS NOT NULL AND id % 1000000 <> "SE")
