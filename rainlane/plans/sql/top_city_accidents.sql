-- The sound accidents of the ten busiest cities.
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY city, state) AS city_rows FROM checked_accidents WHERE reasons = ''
)
SELECT accident_id, started AS start_time, city, state, severity,
    dense_rank() OVER (ORDER BY city_rows DESC, city, state)::int AS city_rank,
    city_rows
FROM sized
QUALIFY city_rank <= 10
