-- Sound accidents per state, day type and hour.
WITH hours AS (
    SELECT state,
        CASE WHEN date IN (SELECT date FROM load_holidays) THEN 'holiday'
             WHEN isodow(date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
        hour(started)::int AS hour,
        count(*) AS accident_rows,
        count(*) FILTER (severity >= 3) AS severe_rows
    FROM checked_accidents
    WHERE reasons = ''
    GROUP BY 1, 2, 3
)
SELECT *,
    accident_rows / sum(accident_rows) OVER (PARTITION BY state, day_type) AS hour_share,
    hour = first_value(hour) OVER (PARTITION BY state, day_type ORDER BY accident_rows DESC, hour) AS is_peak
FROM hours
