SELECT split_part(path, '/', 1) AS disease, CAST(appended_at AS DATE) AS day,
       count(DISTINCT path) AS n_files, count(*) AS n_writes,
       count(CASE WHEN length(chunk) = 0 THEN 1 END) AS n_empty,
       count(CASE WHEN length(chunk) > 0 AND NOT suffix(chunk, chr(10)) THEN 1 END) AS n_unterminated,
       CAST(sum(strlen(chunk)) AS BIGINT) AS size_bytes
FROM raw_appends
GROUP BY 1, 2
