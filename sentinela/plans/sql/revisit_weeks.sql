WITH missing AS (
-- include: missing_weeks
), late AS (
-- include: correct_reporting_delay
), stored AS (
-- include: rebuild_facts_from_raw
), scope AS (
-- include: scope_municipalities
), due AS (
  SELECT disease, id, bool_or(gap) AS missing FROM (
    SELECT disease, CAST(cod_municipio AS BIGINT) * 1000000 + year * 100 + week AS id, true AS gap FROM missing
    UNION ALL SELECT disease, id, false FROM late
  ) WHERE id // 1000000 IN (SELECT cod_municipio FROM scope) GROUP BY disease, id
), answers AS (
  SELECT disease || '/' || geocode || '-' || ey_start || '.csv' AS path, status, string_split(body, chr(10)) AS pieces, requested_at AS line_at
  FROM service_history QUALIFY row_number() OVER (PARTITION BY geocode, disease, ey_start ORDER BY requested_at DESC, request_id DESC) = 1
), pieces AS (
  SELECT path, line_at, unnest(pieces) AS piece, unnest(range(1, len(pieces) + 1)) AS line_no FROM answers WHERE status = 200
), _all_lines AS (
  SELECT path, line_no, CASE WHEN suffix(piece, chr(13)) THEN left(piece, length(piece) - 1) ELSE piece END AS line, line_at FROM pieces
),
-- include: parse_lines
, found AS (
  SELECT * FROM raw_rows WHERE path = disease || '/' || (id // 1000000) || '-' || (id // 100 % 10000) || '.csv'
  QUALIFY row_number() OVER (PARTITION BY disease, id ORDER BY versao_modelo DESC NULLS LAST, line_no DESC) = 1
)
SELECT d.disease, d.id,
       CASE WHEN a.status IS DISTINCT FROM 200 THEN 'failed' WHEN f.id IS NULL THEN 'empty' WHEN d.missing THEN 'recovered'
            WHEN f.versao_modelo > coalesce(s.versao_modelo, DATE '0001-01-01') THEN 'revised' ELSE 'unchanged' END AS outcome,
       f.versao_modelo, f.casos, s.casos AS casos_before
FROM due d
LEFT JOIN answers a ON a.path = d.disease || '/' || (d.id // 1000000) || '-' || (d.id // 100 % 10000) || '.csv'
LEFT JOIN found f ON f.disease = d.disease AND f.id = d.id
LEFT JOIN stored s ON s.disease = d.disease AND s.id = d.id
