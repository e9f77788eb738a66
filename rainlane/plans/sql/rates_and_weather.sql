-- The panel's pairs with census rows, each with every weather reading.
SELECT accident_count::double AS accident_count, average_severity, accidents_per_100k,
    temperature, p.precipitation, snow, wind_speed, visibility
FROM city_day_panel_demographics p
JOIN weather_condition_flags USING (city, state, date)
