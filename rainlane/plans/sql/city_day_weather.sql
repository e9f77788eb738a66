-- The first weather reading of each city-day.
SELECT *
FROM weather_readings
QUALIFY row_number() OVER (PARTITION BY city, state, date ORDER BY station, line_no) = 1
