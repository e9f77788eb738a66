-- Pearson's r between the accident measures, the rate per resident and the weather readings.
WITH names AS (
    SELECT ['accident_count', 'average_severity', 'accidents_per_100k', 'temperature', 'precipitation',
        'snow', 'wind_speed', 'visibility'] AS name, pair // 8 + 1 AS i, pair % 8 + 1 AS j
    FROM range(64) AS pairs(pair)
), vectors AS (
    SELECT list_value(*COLUMNS(*)) AS v FROM rates_and_weather
)
SELECT name[i] AS column_x, name[j] AS column_y, count(v) AS pair_count,
    if(min(v[i]) < max(v[i]) AND min(v[j]) < max(v[j]), corr(v[i], v[j]), NULL) AS r
FROM names
LEFT JOIN vectors ON v[i] + v[j] IS NOT NULL
GROUP BY 1, 2
