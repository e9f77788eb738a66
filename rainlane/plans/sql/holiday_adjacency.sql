-- Whether each panel row lies on, before or after a holiday.
SELECT city, state, date, accident_count, is_holiday,
    (date + 1 IN (SELECT date FROM load_holidays))::int AS pre_holiday,
    (date - 1 IN (SELECT date FROM load_holidays))::int AS post_holiday
FROM city_day_panel
