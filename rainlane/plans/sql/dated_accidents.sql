-- The accidents with a valid start time, parsed, and its day.
SELECT a.* REPLACE (t.time AS start_time), t.date
FROM accidents a
JOIN valid_times t ON t.text = a.start_time
