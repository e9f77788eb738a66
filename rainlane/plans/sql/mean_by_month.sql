-- The mean daily count per month number.
SELECT month, count(*) AS city_days, avg(accident_count) AS mean_count FROM city_day_panel GROUP BY month
