WITH
-- include: body_lines
SELECT disease, TRY_CAST(ey_start AS INTEGER) AS year, geocode AS cod_municipio, request_id, line_no, line
FROM _body_lines WHERE line_no > 1 AND length(line) > 0
