WITH
-- include: scope_lookup
SELECT geocode, disease, year, ew_start, ew_end FROM _plan WHERE ew_start <= ew_end
