WITH
-- include: scope_lookup
SELECT geocode, disease, 'csv' AS format, CAST(ew_start AS VARCHAR) AS ew_start, CAST(ew_end AS VARCHAR) AS ew_end,
       CAST(year AS VARCHAR) AS ey_start, CAST(year AS VARCHAR) AS ey_end
FROM _plan WHERE ew_start <= ew_end
