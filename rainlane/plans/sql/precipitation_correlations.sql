-- Spearman's and Pearson's correlation of precipitation and count, over the panel and per city.
WITH observations AS (
    SELECT scope, if(scope = 'city', city, NULL) AS city, if(scope = 'city', state, NULL) AS state,
        precipitation AS x, if(precipitation IS NULL, NULL, accident_count) AS y
    FROM (SELECT *, unnest(['all', 'city']) AS scope FROM city_day_panel)
    UNION ALL
    SELECT 'all', NULL, NULL, NULL, NULL
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY city, state ORDER BY x) + (count(*) OVER (PARTITION BY city, state, x) - 1) / 2 AS rx,
        rank() OVER (PARTITION BY city, state ORDER BY y) + (count(*) OVER (PARTITION BY city, state, y) - 1) / 2 AS ry
    FROM observations
)
SELECT scope, city, state, count(x) AS n,
    n >= 3 AND min(x) < max(x) AND min(y) < max(y) AS is_defined,
    if(is_defined, corr(rx, ry) FILTER (x IS NOT NULL), NULL) AS spearman,
    if(is_defined, corr(x, y), NULL) AS pearson
FROM ranked
GROUP BY scope, city, state
