-- Every dated weather line's city and finite readings.
SELECT station, line_no, coalesce(city, station) AS city, state, date,
    actual_mean_temp::double AS temperature,
    if(isfinite(actual_precipitation), actual_precipitation, NULL) AS precipitation,
    if(isfinite(snow), snow, NULL) AS snow,
    if(isfinite(visibility), visibility, NULL) AS visibility,
    if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed
FROM dated_weather
LEFT JOIN stations USING (station)
