-- Moments and quartiles of each weather column per station.
SELECT station, column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM weather_cells
GROUP BY ALL
