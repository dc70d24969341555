WITH
-- include: report_records
SELECT file_name, line_no, line FROM _report_records
WHERE trim(line) <> ''
  AND (len(fields) < 9
       OR NOT coalesce(regexp_full_match(
            CASE WHEN length(fields[8]) >= 2 AND prefix(fields[8], '"') AND suffix(fields[8], '"')
                 THEN substr(fields[8], 2, length(fields[8]) - 2) ELSE fields[8] END, '[+-]?[0-9]+')
            AND TRY_CAST(CASE WHEN length(fields[8]) >= 2 AND prefix(fields[8], '"') AND suffix(fields[8], '"')
                 THEN substr(fields[8], 2, length(fields[8]) - 2) ELSE fields[8] END AS INTEGER) IS NOT NULL, false))
