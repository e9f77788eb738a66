-- The panel with its split by time and the mean count of the seven rows before.
SELECT *,
    if(row_number() OVER (ORDER BY date, city, state) <= count(*) OVER () * 4 // 5, 'train', 'test') AS split,
    avg(accident_count) OVER (PARTITION BY city ORDER BY date, state ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        AS prior_count_mean
FROM city_day_panel
