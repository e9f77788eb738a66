-- Each year's share and balancing weight of both risk classes.
WITH classes AS (SELECT year, high_severity_flag, count(*) AS row_count FROM city_day_panel GROUP BY ALL)
SELECT *, row_count / sum(row_count) OVER whole_year AS share, avg(row_count) OVER whole_year / row_count AS weight
FROM classes
WINDOW whole_year AS (PARTITION BY year)
