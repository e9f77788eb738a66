-- Total accidents per month and per year.
SELECT grain, date_trunc(grain, date)::date AS period_start,
    sum(accident_count)::bigint AS total_accidents, count(*) AS city_days
FROM (SELECT *, unnest(['month', 'year']) AS grain FROM city_day_panel)
GROUP BY ALL
