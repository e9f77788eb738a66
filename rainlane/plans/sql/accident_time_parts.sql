-- Each accident's parsed times and the calendar parts of its start.
SELECT accident_id, start_time, t.time AS end_time,
    year(start_time)::int AS year,
    month(start_time)::int AS month,
    day(start_time)::int AS day,
    hour(start_time)::int AS hour,
    isodow(start_time)::int - 1 AS day_of_week
FROM dated_accidents a
LEFT JOIN valid_times t ON t.text = a.end_time
