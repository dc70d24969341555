WITH
-- include: latest_cursor
SELECT cod_municipio, disease,
       CAST(date_diff('day',
            make_date(y, 1, 4) - CAST(dayofweek(make_date(y, 1, 4)) AS INTEGER) + CAST(7 * (w - 1) AS INTEGER),
            DATE '2026-11-08') / 7 AS INTEGER) AS weeks_behind
FROM _latest_cursor
