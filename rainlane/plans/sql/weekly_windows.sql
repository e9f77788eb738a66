-- Clean accidents per city in every seven-day window that holds one.
SELECT city, state, date - back::int AS window_start,
    count(accident_id) AS accident_count, count(accident_id) FILTER (severity >= 3) AS severe_count
FROM (SELECT *, unnest(range(7)) AS back FROM clean_accidents)
GROUP BY ALL
