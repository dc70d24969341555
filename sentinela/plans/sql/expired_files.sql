WITH actions AS (
  SELECT file_path,
         arg_max(action, (committed_at, action_id)) AS last_action,
         max(committed_at) FILTER (action = 'remove') AS removed_at
  FROM storage_log GROUP BY file_path
), files AS (
  SELECT f.file_path, f.size_bytes, greatest(f.modified_at, a.removed_at) AS unreferenced_since, a.last_action
  FROM storage_files f LEFT JOIN actions a USING (file_path)
)
SELECT file_path, size_bytes, unreferenced_since FROM files
WHERE last_action IS DISTINCT FROM 'add' AND unreferenced_since < TIMESTAMP '2026-11-18' - INTERVAL 240 HOUR
