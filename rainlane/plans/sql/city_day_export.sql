-- The panel of the two-year subset, with a row for every weather reading.
WITH days AS (
    SELECT city, state, date,
        count(accident_id) AS accident_count, avg(severity) AS average_severity, max(severity) AS max_severity
    FROM accident_subset
    GROUP BY ALL
), numbered AS (
    SELECT days.*, if(max_severity >= 3, 1, 0) AS high_severity_flag,
        temperature, precipitation, c.* EXCLUDE (date), if(precipitation > 0, 1, 0) AS is_rainy,
        row_number() OVER (ORDER BY date, state, temperature, precipitation) AS position
    FROM days
    JOIN calendar_days c USING (date)
    LEFT JOIN load_station_weather USING (city, state, date)
)
SELECT * EXCLUDE (position),
    lag(accident_count::double) OVER history AS accident_count_lag1,
    avg(accident_count) OVER (history ROWS 6 PRECEDING) AS accident_count_7d_ma
FROM numbered
WINDOW history AS (PARTITION BY city ORDER BY position)
