SELECT path, CAST(sum(strlen(chunk)) AS BIGINT) AS size_bytes, max(appended_at) AS modified_at,
       CAST(count(*) AS INTEGER) AS n_writes
FROM raw_appends GROUP BY path
