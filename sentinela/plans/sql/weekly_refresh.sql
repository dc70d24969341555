WITH
-- include: collect_run
, _new_cursors AS (
SELECT coalesce(c.cod_municipio, CAST(p.geocode AS VARCHAR)) AS cod_municipio,
       coalesce(c.disease, p.disease) AS disease,
       CASE WHEN (p.year IS NOT NULL AND p.week IS NOT NULL AND (c.cod_municipio IS NULL OR c.y IS NULL OR c.w IS NULL OR p.year > c.y OR (p.year = c.y AND p.week > c.w))) THEN p.year ELSE c.y END AS ano_ultima_coleta,
       CASE WHEN (p.year IS NOT NULL AND p.week IS NOT NULL AND (c.cod_municipio IS NULL OR c.y IS NULL OR c.w IS NULL OR p.year > c.y OR (p.year = c.y AND p.week > c.w))) THEN p.week ELSE c.w END AS semana_ultima_coleta,
       CASE WHEN (p.year IS NOT NULL AND p.week IS NOT NULL AND (c.cod_municipio IS NULL OR c.y IS NULL OR c.w IS NULL OR p.year > c.y OR (p.year = c.y AND p.week > c.w))) THEN TIMESTAMP '2026-11-18 06:00:00' ELSE c.ts END AS data_ultima_coleta
FROM _latest_cursor c
FULL OUTER JOIN _run_progress p ON c.cod_municipio = CAST(p.geocode AS VARCHAR) AND c.disease = p.disease
),
-- Landed bodies: data lines of each successful planned request's recorded
-- answer whose week lies in the requested range, landed after every
-- existing write (stamped with the run clock) as whole lines.
_landed AS (
  SELECT * FROM (
    SELECT pl.geocode, pl.disease, pl.year, pl.ew_start, pl.ew_end,
           unnest(string_split(a.body, chr(10))) AS piece,
           unnest(range(1, len(string_split(a.body, chr(10))) + 1)) AS line_no
    FROM _planned pl
    JOIN (
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY geocode, disease, ey_start ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM fetch_responses
      ) WHERE rn = 1
    ) a ON a.geocode = pl.geocode AND a.disease = pl.disease AND a.ey_start = CAST(pl.year AS VARCHAR)
    WHERE a.status = 200
  )
),
_landed_lines AS (
  SELECT disease || '/' || CAST(geocode AS VARCHAR) || '-' || CAST(year AS VARCHAR) || '.csv' AS path,
         CAST(line_no AS INTEGER) AS line_no,
         CASE WHEN suffix(piece, chr(13)) THEN left(piece, length(piece) - 1) ELSE piece END AS line,
         TIMESTAMP '2026-11-18 06:00:00' AS line_at, year, ew_start, ew_end
  FROM _landed WHERE line_no > 1
),
_landed_kept AS (
  SELECT path, line_no, line, line_at FROM (
    SELECT *, CASE WHEN regexp_full_match(split_part(line, ',', 2), '[+-]?[0-9]+')
                   THEN TRY_CAST(split_part(line, ',', 2) AS INTEGER) END AS se
    FROM _landed_lines WHERE length(line) > 0
  ) WHERE se // 100 = year AND se % 100 BETWEEN ew_start AND ew_end
),
-- include: raw_lines
,
_all_lines AS (
  SELECT path, line_no, line, line_at FROM _lines
  UNION ALL
  SELECT path, line_no, line, line_at FROM _landed_kept
),
-- include: parse_lines
, _ready AS (
  SELECT * FROM _new_cursors
  WHERE ano_ultima_coleta IS NOT NULL AND semana_ultima_coleta IS NOT NULL
    AND (ano_ultima_coleta < 2026 OR (ano_ultima_coleta = 2026 AND semana_ultima_coleta <= 45))
),
_zone_files AS (
  SELECT DISTINCT path, split_part(path, '/', 1) AS disease,
         NULLIF(regexp_extract(path, '^([^/]+)/([0-9]+)-([0-9]+)\.csv$', 2), '') AS place,
         TRY_CAST(NULLIF(regexp_extract(path, '^([^/]+)/([0-9]+)-([0-9]+)\.csv$', 3), '') AS INTEGER) AS year
  FROM _all_lines
),
_manifest AS (
  SELECT f.path FROM _zone_files f JOIN _ready c ON c.disease = f.disease AND c.cod_municipio = f.place
  WHERE f.year IS NOT NULL AND f.year <= c.ano_ultima_coleta
),
_kept AS (
  SELECT "data_ini_SE", "SE", "casos_est", "cases_est_min", "cases_est_max", "casos", "p_rt1", "p_inc100k", "Localidade_id", "nivel", "id", "versao_modelo", "tweet", "Rt", "pop", "tempmin", "umidmax", "receptivo", "transmissao", "nivel_inc", "umidmed", "umidmin", "tempmed", "tempmax", "casprov", "casprov_est", "casprov_est_min", "casprov_est_max", "casconf", "notif_accum_year", disease FROM (
    SELECT *, row_number() OVER (PARTITION BY disease, id ORDER BY versao_modelo DESC NULLS LAST, line_at DESC, line_no DESC, path DESC) AS rn
    FROM raw_rows WHERE id IS NOT NULL AND path IN (SELECT path FROM _manifest)
  ) WHERE rn = 1
)
SELECT "data_ini_SE", "SE", "casos_est", "cases_est_min", "cases_est_max", "casos", "p_rt1", "p_inc100k", "Localidade_id", "nivel", "id", "versao_modelo", "tweet", "Rt", "pop", "tempmin", "umidmax", "receptivo", "transmissao", "nivel_inc", "umidmed", "umidmin", "tempmed", "tempmax", "casprov", "casprov_est", "casprov_est_min", "casprov_est_max", "casconf", "notif_accum_year", disease FROM case_weeks c
WHERE NOT EXISTS (SELECT 1 FROM _kept k WHERE k.disease = c.disease AND k.id = c.id)
UNION ALL
SELECT "data_ini_SE", "SE", "casos_est", "cases_est_min", "cases_est_max", "casos", "p_rt1", "p_inc100k", "Localidade_id", "nivel", "id", "versao_modelo", "tweet", "Rt", "pop", "tempmin", "umidmax", "receptivo", "transmissao", "nivel_inc", "umidmed", "umidmin", "tempmed", "tempmax", "casprov", "casprov_est", "casprov_est_min", "casprov_est_max", "casconf", "notif_accum_year", disease FROM _kept
