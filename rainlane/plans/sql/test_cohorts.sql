-- Size, mean and squared standard error of both cohorts of every Welch test.
-- The scope is 'all' or 'city' for the main tests, and 'known' for the tests on days of known weather.
WITH observations AS (
    SELECT scope, if(scope = 'city', city, NULL) AS city, if(scope = 'city', state, NULL) AS state,
        unnest(['is_rainy', 'is_holiday']) AS flag, unnest(['accident_count', 'average_severity']) AS measure,
        unnest([is_rainy, is_holiday]) AS level, unnest([accident_count, average_severity]) AS value
    FROM (SELECT *, unnest(['all', 'city']) AS scope FROM city_day_panel)
    UNION ALL
    SELECT 'known', NULL, NULL, unnest(['is_rainy', 'is_snowy', 'low_visibility']), measure,
        unnest([precipitation > 0, snow > 0, visibility < 5])::int, value
    FROM weather_condition_flags
    JOIN (
        SELECT city, state, date, unnest(['accident_count', 'average_severity']) AS measure,
            unnest([accident_count, average_severity]) AS value
        FROM city_day_panel
    ) USING (city, state, date)
    UNION ALL
    SELECT scope, NULL, NULL, flag, measure, NULL, NULL
    FROM (VALUES ('all', 'is_rainy', 'accident_count'), ('all', 'is_holiday', 'average_severity'),
        ('known', 'is_rainy', 'accident_count'), ('known', 'is_rainy', 'average_severity'),
        ('known', 'is_snowy', 'accident_count'), ('known', 'is_snowy', 'average_severity'),
        ('known', 'low_visibility', 'accident_count'), ('known', 'low_visibility', 'average_severity')
    ) AS always_reported(scope, flag, measure)
)
SELECT scope, city, state, flag, measure,
    count(*) FILTER (level = 1) AS n1, count(*) FILTER (level = 0) AS n0,
    avg(value) FILTER (level = 1) AS mean1, avg(value) FILTER (level = 0) AS mean0,
    if(count(DISTINCT value) FILTER (level = 1) > 1, var_samp(value) FILTER (level = 1) / n1, 0) AS noise1,
    if(count(DISTINCT value) FILTER (level = 0) > 1, var_samp(value) FILTER (level = 0) / n0, 0) AS noise0
FROM observations
GROUP BY scope, city, state, flag, measure
