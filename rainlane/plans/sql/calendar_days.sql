-- The holiday and calendar columns of every day that occurs.
SELECT DISTINCT date,
    (date IN (SELECT date FROM load_holidays))::int AS is_holiday,
    year(date)::int AS year,
    month(date)::int AS month,
    isodow(date)::int - 1 AS day_of_week,
    (isodow(date) >= 6)::int AS is_weekend,
    CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) <= 5 THEN 'Spring'
         WHEN month(date) <= 8 THEN 'Summer' ELSE 'Fall' END AS season
FROM valid_times
