-- The panel paired with every census row of its city name; history runs over the pairs.
-- NaN is found by its text, because DuckDB may answer isnan from file statistics that leave NaN out.
WITH paired AS (
    SELECT p.* EXCLUDE (accident_count_lag1, accident_count_7d_ma), population,
        if(density::text LIKE '%nan', NULL, density) AS density,
        if(median_income::text LIKE '%nan', NULL, median_income) AS median_income,
        accident_count / nullif(population, 0) * 100000 AS accidents_per_100k
    FROM city_day_panel p
    LEFT JOIN demographics d ON d.city = p.city
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY date, state, population, density, median_income) AS position FROM paired
)
SELECT * EXCLUDE (position),
    lag(accident_count::double) OVER history AS accident_count_lag1,
    avg(accident_count) OVER (history ROWS 6 PRECEDING) AS accident_count_7d_ma
FROM numbered
WINDOW history AS (PARTITION BY city ORDER BY position)
