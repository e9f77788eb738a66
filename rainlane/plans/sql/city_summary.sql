-- Cities ranked by total accidents.
SELECT city, state, sum(accident_count)::bigint AS total_accidents,
    avg(accident_count) AS mean_daily_accidents, avg(average_severity) AS mean_severity,
    row_number() OVER (ORDER BY sum(accident_count) DESC, city, state)::int AS city_rank
FROM city_day_panel
GROUP BY city, state
