-- The model inputs, filled and encoded from the train rows.
WITH train AS (SELECT * FROM split_panel WHERE split = 'train')
SELECT city, state, date, split, high_severity_flag, accident_count,
    if(EXISTS (SELECT 1 FROM train), month, NULL)::double AS month,
    if(EXISTS (SELECT 1 FROM train), day_of_week, NULL)::double AS day_of_week,
    if(EXISTS (SELECT 1 FROM train), is_weekend, NULL)::double AS is_weekend,
    if(EXISTS (SELECT 1 FROM train), is_holiday, NULL)::double AS is_holiday,
    if(fill[1] IS NULL, NULL, coalesce(temperature, fill[1])) AS temperature,
    if(fill[2] IS NULL, NULL, coalesce(precipitation, fill[2])) AS precipitation,
    if(EXISTS (SELECT 1 FROM train), is_rainy, NULL)::double AS is_rainy,
    if(fill[3] IS NULL, NULL, coalesce(accident_count_lag1, fill[3])) AS accident_count_lag1,
    if(fill[4] IS NULL, NULL, coalesce(prior_count_mean, fill[4])) AS prior_count_mean,
    if('Fall' IN (SELECT season FROM train), season = 'Fall', NULL)::double AS season_fall,
    if('Spring' IN (SELECT season FROM train), season = 'Spring', NULL)::double AS season_spring,
    if('Summer' IN (SELECT season FROM train), season = 'Summer', NULL)::double AS season_summer,
    if('Winter' IN (SELECT season FROM train), season = 'Winter', NULL)::double AS season_winter
FROM (
    SELECT *, (
        SELECT [median(temperature), median(precipitation), median(accident_count_lag1), median(prior_count_mean)]
        FROM train
    ) AS fill
    FROM split_panel
)
