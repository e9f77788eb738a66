-- Every city's yearly accidents per 100,000 residents, ranked within the year.
WITH totals AS (
    SELECT city, state, year(date)::int AS year, sum(accident_count)::bigint AS total_accidents
    FROM city_day_counts
    GROUP BY ALL
), residents AS (
    SELECT city, state, max(population) AS population FROM demographics WHERE population > 0 GROUP BY ALL
), rates AS (
    SELECT *, total_accidents / population * 100000 AS accidents_per_100k
    FROM totals
    LEFT JOIN residents USING (city, state)
)
SELECT *,
    if(population IS NULL, NULL, rank() OVER (PARTITION BY year ORDER BY accidents_per_100k DESC))::int AS rate_rank
FROM rates
