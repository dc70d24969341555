-- include: report_records
, header AS (
  SELECT file_name, names, len(names) AS n_names,
         list_position(names, 'UF') AS p_uf, list_position(names, 'Nome_UF') AS p_nuf,
         list_position(names, 'Código Município Completo') AS p_cod, list_position(names, 'Nome_Município') AS p_nome
  FROM (
    SELECT file_name,
           list_transform(
             list_transform(
               string_split(array_to_string(list_transform(string_split(line, '"'),
                   lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ';', chr(1)) ELSE x END), '"'), ';'),
               lambda f: replace(f, chr(1), ';')),
             lambda f: CASE WHEN length(f) >= 2 AND prefix(f, '"') AND suffix(f, '"') THEN substr(f, 2, length(f) - 2) ELSE f END) AS names
    FROM geo_report_lines WHERE line_no = 7
  )
), rec AS (
  SELECT r.file_name, r.line_no, len(r.fields) AS n_fields, coalesce(h.n_names, 9) AS n_names,
         list_transform(r.fields, lambda f: CASE WHEN length(f) >= 2 AND prefix(f, '"') AND suffix(f, '"') THEN substr(f, 2, length(f) - 2) ELSE f END) AS f,
         h.p_uf, h.p_nuf, h.p_cod, h.p_nome
  FROM _report_records r LEFT JOIN header h ON h.file_name = r.file_name
  WHERE trim(r.line) <> ''
), typed AS (
  SELECT file_name, line_no, n_fields, n_names,
         CASE WHEN p_uf > 0 AND regexp_full_match(f[p_uf], '[+-]?[0-9]+') THEN TRY_CAST(f[p_uf] AS INTEGER) END AS cod_uf,
         CASE WHEN p_nuf > 0 THEN f[p_nuf] END AS uf,
         CASE WHEN p_cod > 0 AND regexp_full_match(f[p_cod], '[+-]?[0-9]+') THEN TRY_CAST(f[p_cod] AS INTEGER) END AS cod_municipio,
         CASE WHEN p_nome > 0 THEN f[p_nome] END AS municipio
  FROM rec
)
