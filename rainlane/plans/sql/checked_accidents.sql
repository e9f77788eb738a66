-- Every accident with its parsed start and what is wrong with it.
SELECT a.*, s.time AS started, s.date,
    concat_ws(',',
        CASE WHEN s.time IS NULL THEN 'start_time' END,
        CASE WHEN end_time IS NOT NULL AND e.time IS NULL THEN 'end_time' END,
        CASE WHEN severity IS NULL THEN 'severity' END,
        CASE WHEN city IS NULL OR state IS NULL THEN 'location' END,
        CASE WHEN isfinite(start_lat + start_lng) AND abs(start_lat) <= 90 AND abs(start_lng) <= 180
            THEN NULL ELSE 'coordinates' END) AS reasons
FROM accidents a
LEFT JOIN valid_times s ON s.text = a.start_time
LEFT JOIN valid_times e ON e.text = a.end_time
