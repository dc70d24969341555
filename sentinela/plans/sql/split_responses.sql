SELECT request_id, geocode, disease, TRY_CAST(ey_start AS INTEGER) AS year, status,
       CASE WHEN status IS NULL THEN 'error' WHEN status = 200 THEN 'ok' ELSE 'bad_status' END AS outcome
FROM fetch_responses
