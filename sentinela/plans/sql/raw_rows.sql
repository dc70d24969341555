-- include: raw_lines
,
_all_lines AS (SELECT path, line_no, line, line_at FROM _lines),
-- include: parse_lines
