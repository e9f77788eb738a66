-- Each panel row's weather readings and flags.
SELECT city, state, date, p.precipitation, snow, visibility, wind_speed, is_rainy,
    if(snow > 0, 1, 0) AS is_snowy,
    if(visibility < 5, 1, 0) AS low_visibility,
    if(visibility < 0.625, 1, 0) AS is_foggy
FROM city_day_panel p
LEFT JOIN city_day_weather USING (city, state, date)
