-- Each station's chart data for the download year.
SELECT station, line_no, date,
    row_number() OVER (PARTITION BY station ORDER BY date, line_no)::int - 1 AS day_order,
    record_min_temp AS record_base, record_max_temp - record_min_temp AS record_height,
    average_min_temp AS average_base, average_max_temp - average_min_temp AS average_height,
    actual_min_temp AS actual_base, actual_max_temp - actual_min_temp AS actual_height,
    coalesce(record_max_temp <= actual_max_temp, false) AS is_record_high,
    coalesce(record_min_temp >= actual_min_temp, false) AS is_record_low,
    if(day(date) = 1, monthname(date), NULL) AS month_label
FROM dated_weather
WHERE date BETWEEN '2014-07-01' AND '2015-06-30'
