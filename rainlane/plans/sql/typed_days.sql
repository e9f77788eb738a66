-- The panel with each row's day type.
SELECT *, CASE WHEN is_holiday = 1 THEN 'holiday' WHEN is_weekend = 1 THEN 'weekend' ELSE 'weekday' END AS day_type
FROM city_day_panel
