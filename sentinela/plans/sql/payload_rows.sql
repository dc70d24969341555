WITH
-- include: body_lines
SELECT request_id, line_no, line FROM _body_lines WHERE line_no > 1 AND length(line) > 0
