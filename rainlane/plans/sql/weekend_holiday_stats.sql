-- Daily counts by the weekend flag and by the holiday flag.
SELECT segment, flag, count(*) AS city_days, avg(accident_count) AS mean_count, median(accident_count) AS median_count
FROM city_day_panel UNPIVOT (flag FOR segment IN (is_weekend, is_holiday))
GROUP BY ALL
