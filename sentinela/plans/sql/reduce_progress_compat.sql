SELECT geocode, disease, TRY_CAST(ey_start AS INTEGER) AS year, TRY_CAST(ew_end AS INTEGER) AS week FROM (
  SELECT *, row_number() OVER (PARTITION BY geocode, disease ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM fetch_responses WHERE status = 200
) WHERE rn = 1
