WITH
-- include: raw_rows
SELECT path, line_no, line, reason FROM _parsed WHERE reason IS NOT NULL
