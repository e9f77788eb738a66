-- Days observed and record-setting days per station and year.
SELECT station, year(date)::int AS year,
    count(DISTINCT date) AS observed_days,
    count(DISTINCT date) FILTER (record_max_temp <= actual_max_temp) AS record_high_days,
    count(DISTINCT date) FILTER (record_min_temp >= actual_min_temp) AS record_low_days
FROM dated_weather
GROUP BY ALL
