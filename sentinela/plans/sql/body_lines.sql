-- Lines of successful bodies: split on LF, one trailing CR dropped, header
-- (line 1) and empty lines skipped.
_body_pieces AS (
  SELECT request_id, geocode, disease, ey_start,
         unnest(string_split(body, chr(10))) AS piece,
         unnest(range(1, len(string_split(body, chr(10))) + 1)) AS line_no
  FROM fetch_responses WHERE status = 200
),
_body_lines AS (
  SELECT request_id, geocode, disease, ey_start, CAST(line_no AS INTEGER) AS line_no,
         CASE WHEN suffix(piece, chr(13)) THEN left(piece, length(piece) - 1) ELSE piece END AS line
  FROM _body_pieces
)
