WITH files AS (
  SELECT path, string_agg(chunk, '' ORDER BY appended_at, append_id) AS txt FROM raw_appends GROUP BY path
), h AS (
  SELECT path, split_part(txt, chr(10), 1) AS first FROM files
)
SELECT path, CASE WHEN suffix(first, chr(13)) THEN left(first, length(first) - 1) ELSE first END AS header
FROM h
WHERE (CASE WHEN suffix(first, chr(13)) THEN left(first, length(first) - 1) ELSE first END)
      <> 'data_ini_SE,SE,casos_est,cases_est_min,cases_est_max,casos,p_rt1,p_inc100k,Localidade_id,nivel,id,versao_modelo,tweet,Rt,pop,tempmin,umidmax,receptivo,transmissao,nivel_inc,umidmed,umidmin,tempmed,tempmax,casprov,casprov_est,casprov_est_min,casprov_est_max,casconf,notif_accum_year'
