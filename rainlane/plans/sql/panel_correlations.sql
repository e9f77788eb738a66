-- Pearson's r between the accident measures, weather and history.
WITH names AS (
    SELECT ['accident_count', 'average_severity', 'high_severity_flag', 'temperature', 'precipitation',
        'accident_count_lag1', 'accident_count_7d_ma'] AS name, pair // 7 + 1 AS i, pair % 7 + 1 AS j
    FROM range(49) AS pairs(pair)
), vectors AS (
    SELECT [accident_count, average_severity, high_severity_flag, temperature, precipitation,
        accident_count_lag1, accident_count_7d_ma] AS v
    FROM city_day_panel
)
SELECT name[i] AS column_x, name[j] AS column_y, count(v) AS pair_count,
    if(min(v[i]) < max(v[i]) AND min(v[j]) < max(v[j]), corr(v[i], v[j]), NULL) AS r
FROM names
LEFT JOIN vectors ON v[i] + v[j] IS NOT NULL
GROUP BY 1, 2
