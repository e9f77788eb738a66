-- Accidents on and around each holiday against the ordinary days of the same city and weekday.
WITH baselines AS (
    SELECT city, state, isodow(date) - 1 AS day_of_week, avg(accident_count) AS baseline
    FROM holiday_adjacency
    WHERE is_holiday = 0 AND pre_holiday = 0 AND post_holiday = 0
    GROUP BY ALL
)
SELECT holiday, (p.date - h.date)::int AS day_offset, count(*) AS city_days,
    sum(accident_count)::bigint AS actual_accidents, sum(baseline) AS expected_accidents,
    sum(accident_count) / nullif(sum(baseline), 0) AS ratio, avg(average_severity) AS mean_severity
FROM city_day_panel p
JOIN baselines USING (city, state, day_of_week)
JOIN load_holidays h ON p.date BETWEEN h.date - 1 AND h.date + 1
WHERE holiday IS NOT NULL
GROUP BY ALL
