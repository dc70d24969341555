WITH
-- include: raw_rows
,
-- include: latest_cursor
, lens AS (
  SELECT y AS year,
         CAST(date_diff('day',
              make_date(y, 1, 4) - CAST(dayofweek(make_date(y, 1, 4)) AS INTEGER),
              make_date(y + 1, 1, 4) - CAST(dayofweek(make_date(y + 1, 1, 4)) AS INTEGER)) / 7 AS INTEGER) AS n_weeks
  FROM range(1990, 2100) t(y)
), cy AS (
  SELECT c.cod_municipio, c.disease, c.y, c.w, unnest(range(2022, c.y + 1)) AS year
  FROM _latest_cursor c WHERE c.y IS NOT NULL AND c.w IS NOT NULL
), claimed AS (
  SELECT cy.cod_municipio, cy.disease, CAST(cy.year AS INTEGER) AS year,
         unnest(range(1, CASE WHEN cy.year = cy.y THEN least(cy.w, l.n_weeks) ELSE l.n_weeks END + 1)) AS week
  FROM cy JOIN lens l ON l.year = cy.year
), held AS (
  SELECT DISTINCT disease, NULLIF(regexp_extract(path, '^([^/]+)/([0-9]+)-([0-9]+)\.csv$', 2), '') AS place, "SE"
  FROM raw_rows WHERE "SE" IS NOT NULL
)
SELECT c.cod_municipio, c.disease, c.year, CAST(c.week AS INTEGER) AS week FROM claimed c
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.disease = c.disease AND h.place = c.cod_municipio
                  AND h."SE" = c.year * 100 + c.week)
