WITH
-- include: raw_rows
, g AS (
  SELECT disease,
         TRY_CAST(NULLIF(regexp_extract(path, '^([^/]+)/([0-9]+)-([0-9]+)\.csv$', 2), '') AS INTEGER) AS cod_municipio,
         CAST(floor("SE" / 100) AS INTEGER) AS year, count(DISTINCT "SE") AS weeks_present
  FROM raw_rows WHERE "SE" IS NOT NULL GROUP BY 1, 2, 3
)
SELECT disease, cod_municipio, year, CAST(weeks_present AS INTEGER) AS weeks_present,
       CAST(CASE WHEN year = 2026 THEN 45 ELSE
            date_diff('day',
              make_date(year, 1, 4) - CAST(dayofweek(make_date(year, 1, 4)) AS INTEGER),
              make_date(year + 1, 1, 4) - CAST(dayofweek(make_date(year + 1, 1, 4)) AS INTEGER)) / 7 END AS INTEGER) AS weeks_expected
FROM g
