-- How many of each city's panel days per year have weather.
WITH matches AS (SELECT city, state, date, count(*) AS lines FROM load_station_weather GROUP BY ALL)
SELECT city, state, year,
    count(*) AS panel_days,
    count(lines) AS matched_days,
    count(*) FILTER (lines >= 2) AS repeated_days,
    count(*) - count(precipitation) AS unknown_rain_days,
    count(lines) / count(*) AS coverage
FROM city_day_panel
LEFT JOIN matches USING (city, state, date)
GROUP BY ALL
