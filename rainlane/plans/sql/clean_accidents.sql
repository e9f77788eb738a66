-- The usable accidents of the station cities in the analysis years.
SELECT accident_id, start_time, city, state, severity, date FROM kept_accidents
