-- One row per holiday date; the earliest line names it.
SELECT date, 1 AS is_holiday, holiday
FROM holidays
JOIN valid_times ON text = holiday_date
QUALIFY line_no = min(line_no) OVER (PARTITION BY date)
