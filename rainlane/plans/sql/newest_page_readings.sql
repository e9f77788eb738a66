-- Each station-day's newest download, with its readings if it is accepted.
SELECT station, date, fetch_id, is_accepted,
    if(is_accepted, actual_mean_temp::double, NULL) AS temperature,
    if(is_accepted, actual_precipitation, NULL) AS precipitation
FROM newest_pages
