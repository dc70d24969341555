SELECT cod_municipio, disease, count(*) AS n_rows,
       count(DISTINCT {'c': cod_municipio, 'd': disease, 'y': ano_ultima_coleta, 'w': semana_ultima_coleta,
                       't': data_ultima_coleta}) AS n_distinct
FROM collect_cursors GROUP BY cod_municipio, disease HAVING count(*) > 1
