-- Accidents per city and day, for every city and year.
SELECT city, state, date,
    count(accident_id) AS accident_count,
    avg(severity) AS average_severity,
    max(severity) AS max_severity,
    if(max(severity) >= 3, 1, 0) AS high_severity_flag
FROM dated_accidents
WHERE city IS NOT NULL AND state IS NOT NULL
GROUP BY city, state, date
