-- The mean daily count per season.
SELECT season, list_position(['Winter', 'Spring', 'Summer', 'Fall'], season) AS season_order,
    count(*) AS city_days, avg(accident_count) AS mean_count
FROM city_day_panel
GROUP BY season
