-- Accidents per city and day with weather, holiday, calendar and history.
WITH days AS (
    SELECT city, state, date,
        count(accident_id) AS accident_count, avg(severity) AS average_severity, max(severity) AS max_severity
    FROM clean_accidents
    GROUP BY ALL
)
SELECT days.*, if(max_severity >= 3, 1, 0) AS high_severity_flag,
    temperature, precipitation, c.* EXCLUDE (date), if(precipitation > 0, 1, 0) AS is_rainy,
    lag(accident_count::double) OVER history AS accident_count_lag1,
    avg(accident_count) OVER (history ROWS 6 PRECEDING) AS accident_count_7d_ma
FROM days
JOIN calendar_days c USING (date)
LEFT JOIN city_day_weather USING (city, state, date)
WINDOW history AS (PARTITION BY city ORDER BY date, state)
