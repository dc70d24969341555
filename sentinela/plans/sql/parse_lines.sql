-- Data lines of _all_lines (path, line_no, line, line_at) parsed by position
-- into the 30 declared columns; raw_rows keeps the well-formed ones.
_data_lines AS (
  SELECT path, line_no, line, line_at, string_split(line, ',') AS f
  FROM _all_lines
  WHERE line_no > 1 AND length(line) > 0
),
_typed AS (
  SELECT path, line_no, line, line_at, len(f) AS n_fields,
    CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[1] AS DATE) END AS "data_ini_SE",
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS "SE",
    CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[3] AS FLOAT) END AS "casos_est",
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS "cases_est_min",
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS "cases_est_max",
    CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS "casos",
    CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[7] AS FLOAT) END AS "p_rt1",
    CASE WHEN regexp_full_match(f[8], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[8] AS FLOAT) END AS "p_inc100k",
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS "Localidade_id",
    CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS "nivel",
    CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS BIGINT) END AS "id",
    CASE WHEN regexp_full_match(f[12], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[12] AS DATE) END AS "versao_modelo",
    CASE WHEN regexp_full_match(f[13], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[13] AS FLOAT) END AS "tweet",
    CASE WHEN regexp_full_match(f[14], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[14] AS FLOAT) END AS "Rt",
    CASE WHEN regexp_full_match(f[15], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[15] AS FLOAT) END AS "pop",
    CASE WHEN regexp_full_match(f[16], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[16] AS FLOAT) END AS "tempmin",
    CASE WHEN regexp_full_match(f[17], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[17] AS FLOAT) END AS "umidmax",
    CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN TRY_CAST(f[18] AS INTEGER) END AS "receptivo",
    CASE WHEN regexp_full_match(f[19], '[+-]?[0-9]+') THEN TRY_CAST(f[19] AS INTEGER) END AS "transmissao",
    CASE WHEN regexp_full_match(f[20], '[+-]?[0-9]+') THEN TRY_CAST(f[20] AS INTEGER) END AS "nivel_inc",
    CASE WHEN regexp_full_match(f[21], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[21] AS FLOAT) END AS "umidmed",
    CASE WHEN regexp_full_match(f[22], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[22] AS FLOAT) END AS "umidmin",
    CASE WHEN regexp_full_match(f[23], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[23] AS FLOAT) END AS "tempmed",
    CASE WHEN regexp_full_match(f[24], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[24] AS FLOAT) END AS "tempmax",
    CASE WHEN regexp_full_match(f[25], '[+-]?[0-9]+') THEN TRY_CAST(f[25] AS INTEGER) END AS "casprov",
    CASE WHEN regexp_full_match(f[26], '[+-]?[0-9]+') THEN TRY_CAST(f[26] AS INTEGER) END AS "casprov_est",
    CASE WHEN regexp_full_match(f[27], '[+-]?[0-9]+') THEN TRY_CAST(f[27] AS INTEGER) END AS "casprov_est_min",
    CASE WHEN regexp_full_match(f[28], '[+-]?[0-9]+') THEN TRY_CAST(f[28] AS INTEGER) END AS "casprov_est_max",
    CASE WHEN regexp_full_match(f[29], '[+-]?[0-9]+') THEN TRY_CAST(f[29] AS INTEGER) END AS "casconf",
    CASE WHEN regexp_full_match(f[30], '[+-]?[0-9]+') THEN TRY_CAST(f[30] AS INTEGER) END AS "notif_accum_year",
    f
  FROM _data_lines
),
_parsed AS (
  SELECT *,
    CASE WHEN n_fields <> 30 THEN 'fields'
         WHEN (f[1] <> '' AND "data_ini_SE" IS NULL)
      OR (f[2] <> '' AND "SE" IS NULL)
      OR (f[3] <> '' AND "casos_est" IS NULL)
      OR (f[4] <> '' AND "cases_est_min" IS NULL)
      OR (f[5] <> '' AND "cases_est_max" IS NULL)
      OR (f[6] <> '' AND "casos" IS NULL)
      OR (f[7] <> '' AND "p_rt1" IS NULL)
      OR (f[8] <> '' AND "p_inc100k" IS NULL)
      OR (f[9] <> '' AND "Localidade_id" IS NULL)
      OR (f[10] <> '' AND "nivel" IS NULL)
      OR (f[11] <> '' AND "id" IS NULL)
      OR (f[12] <> '' AND "versao_modelo" IS NULL)
      OR (f[13] <> '' AND "tweet" IS NULL)
      OR (f[14] <> '' AND "Rt" IS NULL)
      OR (f[15] <> '' AND "pop" IS NULL)
      OR (f[16] <> '' AND "tempmin" IS NULL)
      OR (f[17] <> '' AND "umidmax" IS NULL)
      OR (f[18] <> '' AND "receptivo" IS NULL)
      OR (f[19] <> '' AND "transmissao" IS NULL)
      OR (f[20] <> '' AND "nivel_inc" IS NULL)
      OR (f[21] <> '' AND "umidmed" IS NULL)
      OR (f[22] <> '' AND "umidmin" IS NULL)
      OR (f[23] <> '' AND "tempmed" IS NULL)
      OR (f[24] <> '' AND "tempmax" IS NULL)
      OR (f[25] <> '' AND "casprov" IS NULL)
      OR (f[26] <> '' AND "casprov_est" IS NULL)
      OR (f[27] <> '' AND "casprov_est_min" IS NULL)
      OR (f[28] <> '' AND "casprov_est_max" IS NULL)
      OR (f[29] <> '' AND "casconf" IS NULL)
      OR (f[30] <> '' AND "notif_accum_year" IS NULL)
         THEN 'value' END AS reason,
    split_part(path, '/', 1) AS disease
  FROM _typed
),
raw_rows AS (
  SELECT path, line_no, line_at, "data_ini_SE", "SE", "casos_est", "cases_est_min", "cases_est_max", "casos", "p_rt1", "p_inc100k", "Localidade_id", "nivel", "id", "versao_modelo", "tweet", "Rt", "pop", "tempmin", "umidmax", "receptivo", "transmissao", "nivel_inc", "umidmed", "umidmin", "tempmed", "tempmax", "casprov", "casprov_est", "casprov_est_min", "casprov_est_max", "casconf", "notif_accum_year", disease
  FROM _parsed WHERE reason IS NULL
)
