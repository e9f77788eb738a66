-- The weather lines with a valid date.
SELECT w.*, t.date FROM station_weather w JOIN valid_times t ON t.text = w.obs_date
