WITH
-- include: progress
SELECT geocode, disease, year, week FROM _progress
