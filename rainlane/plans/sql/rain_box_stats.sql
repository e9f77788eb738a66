-- Box-plot figures of the daily counts on rainy and clear days.
WITH boxes AS (
    SELECT is_rainy, count(*) AS city_days, quantile_cont(accident_count, 0.25) AS q1,
        quantile_cont(accident_count, 0.5) AS median, quantile_cont(accident_count, 0.75) AS q3
    FROM city_day_panel
    GROUP BY is_rainy
), fenced AS (
    SELECT boxes.*, accident_count, accident_count BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes
    JOIN city_day_panel USING (is_rainy)
)
SELECT is_rainy, city_days, q1, median, q3,
    min(accident_count) FILTER (inside) AS whisker_low,
    max(accident_count) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY ALL
