-- The days of the download year without valid weather.
WITH lines AS (
    SELECT station, date, bool_or(is_valid) AS has_valid_line
    FROM load_station_weather
    JOIN validate_station_weather USING (station, line_no)
    GROUP BY ALL
)
SELECT m.*,
    CASE WHEN file_path IN (SELECT file_path FROM station_pages) THEN 'rejected_page'
         WHEN has_valid_line IS NOT NULL THEN 'invalid_row' ELSE 'absent' END AS reason
FROM weather_page_manifest m
LEFT JOIN lines USING (station, date)
ANTI JOIN parse_weather_pages USING (station, date)
WHERE has_valid_line IS NOT TRUE
