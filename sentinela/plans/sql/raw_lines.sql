-- Raw zone lines, rebuilt the plain way: each file is its writes concatenated in
-- (appended_at, append_id) order and split on LF. A line's time is that of the
-- write holding its last character. Data lines are parsed by position.
_chunks AS (
  SELECT path, appended_at, append_id, chunk,
         SUM(length(chunk)) OVER (PARTITION BY path ORDER BY appended_at, append_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS end_off
  FROM raw_appends
),
_files AS (
  SELECT path, string_agg(chunk, '' ORDER BY appended_at, append_id) AS txt
  FROM raw_appends GROUP BY path
),
_pieces AS (
  SELECT path, unnest(string_split(txt, chr(10))) AS piece,
         unnest(range(1, len(string_split(txt, chr(10))) + 1)) AS line_no
  FROM _files
),
_offsets AS (
  SELECT path, line_no, piece,
         SUM(length(piece) + 1) OVER (PARTITION BY path ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           - 2 AS last_off
  FROM _pieces
),
_lines AS (
  SELECT o.path, CAST(o.line_no AS INTEGER) AS line_no,
         CASE WHEN suffix(o.piece, chr(13)) THEN left(o.piece, length(o.piece) - 1) ELSE o.piece END AS line,
         c.appended_at AS line_at
  FROM _offsets o
  JOIN _chunks c
    ON c.path = o.path AND o.last_off >= c.end_off - length(c.chunk) AND o.last_off < c.end_off
  WHERE length(o.piece) > 0
)
