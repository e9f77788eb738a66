-- Moments and quartiles of the panel's numeric and date columns.
SELECT column_name, count(value) AS value_count, avg(value) AS mean,
    stddev_samp(value) FILTER (column_name <> 'date') AS std,
    min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM panel_missingness
LEFT JOIN panel_cells USING (column_name)
WHERE data_type <> 'string'
GROUP BY column_name
