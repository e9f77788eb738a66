-- Counts and severity per season and weather condition.
SELECT season,
    CASE WHEN snow > 0 THEN 'snowy' WHEN p.precipitation > 0 THEN 'rainy'
         WHEN p.precipitation IS NULL THEN 'unknown' ELSE 'clear' END AS condition,
    count(*) AS city_days, avg(accident_count) AS mean_count,
    avg(average_severity) AS mean_severity, avg(high_severity_flag) AS high_severity_share
FROM city_day_panel p
JOIN weather_condition_flags USING (city, state, date)
GROUP BY ALL
