-- The panel rows whose city and state belong to one station, with history kept per city and state.
SELECT * REPLACE (
    lag(accident_count::double) OVER history AS accident_count_lag1,
    avg(accident_count) OVER (history ROWS 6 PRECEDING) AS accident_count_7d_ma)
FROM city_day_panel
SEMI JOIN stations USING (city, state)
WINDOW history AS (PARTITION BY city, state ORDER BY date)
