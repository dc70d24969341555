SELECT disease || '/' || cod_municipio || '-' || CAST(ano_ultima_coleta AS VARCHAR) || '.csv' AS path,
       disease, cod_municipio, ano_ultima_coleta AS year
FROM collect_cursors
WHERE ano_ultima_coleta < 2026 OR (ano_ultima_coleta = 2026 AND semana_ultima_coleta = 46)
