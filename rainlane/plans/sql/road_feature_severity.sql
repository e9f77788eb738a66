-- Severity with and without each road feature, by weather.
WITH marked AS (
    SELECT severity,
        CASE WHEN precipitation IS NULL THEN 'unknown' WHEN precipitation > 0 THEN 'wet' ELSE 'dry' END AS weather,
        unnest(['junction', 'traffic_signal', 'crossing']) AS feature,
        unnest([junction, traffic_signal, crossing]) AS is_present
    FROM kept_accidents
    JOIN city_day_panel USING (city, state, date)
)
SELECT feature, is_present, weather,
    count(*) AS accident_rows, avg(severity) AS mean_severity, avg((severity >= 3)::int) AS severe_share
FROM marked
WHERE is_present IS NOT NULL
GROUP BY ALL
