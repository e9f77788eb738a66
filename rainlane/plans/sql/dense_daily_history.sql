-- Every calendar day of each city's range, with daily lags and means.
WITH every_day AS (
    SELECT city, state, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::date AS date
    FROM city_day_panel
    GROUP BY city, state
), filled AS (
    SELECT city, state, date, coalesce(accident_count, 0) AS accident_count
    FROM every_day
    LEFT JOIN city_day_panel USING (city, state, date)
)
SELECT *,
    lag(accident_count) OVER days AS count_lag1,
    avg(accident_count) OVER (days ROWS 6 PRECEDING) AS count_ma7,
    avg(accident_count) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior_ma7
FROM filled
WINDOW days AS (PARTITION BY city, state ORDER BY date)
