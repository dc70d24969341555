SELECT * FROM collect_cursors
WHERE ano_ultima_coleta IS NOT NULL AND semana_ultima_coleta IS NOT NULL
  AND (ano_ultima_coleta < 2026 OR (ano_ultima_coleta = 2026 AND semana_ultima_coleta <= 45))
