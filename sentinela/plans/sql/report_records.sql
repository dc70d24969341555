-- Report lines after each file's header, split on ';' outside double quotes
-- (each quote toggles "inside"), with the state and place-code fields typed.
_report_records AS (
  SELECT file_name, line_no, line,
         list_transform(
           string_split(
             array_to_string(
               list_transform(string_split(line, '"'),
                 lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ';', chr(1)) ELSE x END),
               '"'),
             ';'),
           lambda f: replace(f, chr(1), ';')) AS fields
  FROM geo_report_lines
  WHERE line_no > 7
),
_report_places AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS INTEGER) END AS cod_uf,
         CASE WHEN regexp_full_match(fields[8], '[+-]?[0-9]+') THEN TRY_CAST(fields[8] AS INTEGER) END AS cod_municipio
  FROM _report_records
)
