-- Counts and severity per day type.
SELECT day_type, count(*) AS city_days, avg(accident_count) AS mean_count,
    median(accident_count) AS median_count, avg(average_severity) AS mean_severity
FROM typed_days
GROUP BY day_type
