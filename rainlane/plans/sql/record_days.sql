-- The weather lines that equal or break a record.
SELECT station, line_no, date, 'high' AS kind,
    actual_max_temp AS temperature, actual_max_temp - record_max_temp AS margin
FROM dated_weather
WHERE actual_max_temp >= record_max_temp
UNION ALL
SELECT station, line_no, date, 'low', actual_min_temp, record_min_temp - actual_min_temp
FROM dated_weather
WHERE actual_min_temp <= record_min_temp
