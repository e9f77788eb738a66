-- The first weather line of each station-day, overlaid with the accepted pages.
WITH lines AS (
    SELECT * FROM load_station_weather QUALIFY line_no = min(line_no) OVER (PARTITION BY station, date)
)
SELECT station, date,
    if(p.date IS NULL, temperature, actual_mean_temp) AS temperature,
    if(p.date IS NULL, precipitation, actual_precipitation) AS precipitation,
    CASE WHEN p.date IS NULL THEN 'kept' WHEN line_no IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM lines
FULL JOIN parse_weather_pages p USING (station, date)
