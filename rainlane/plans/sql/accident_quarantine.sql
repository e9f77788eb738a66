-- The unusable accidents with their reasons.
-- NaN is found by its text, because DuckDB may answer isnan from file statistics that leave NaN out.
SELECT accident_id, start_time, end_time, city, state, severity,
    if(start_lat::text LIKE '%nan', NULL, start_lat) AS start_lat,
    if(start_lng::text LIKE '%nan', NULL, start_lng) AS start_lng,
    reasons
FROM checked_accidents
WHERE reasons <> ''
