-- One cursor per key: latest stamp, then greater year, then week.
_latest_cursor AS (
  SELECT cod_municipio, disease, ano_ultima_coleta AS y, semana_ultima_coleta AS w, data_ultima_coleta AS ts
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cod_municipio, disease
      ORDER BY data_ultima_coleta DESC, ano_ultima_coleta DESC NULLS LAST, semana_ultima_coleta DESC NULLS LAST
    ) AS rn
    FROM collect_cursors
  ) WHERE rn = 1
)
