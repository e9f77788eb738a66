-- The station cities' accidents of 2016 and of 2021.
SELECT accident_id, t.time AS start_time, city, state, severity, t.date
FROM accidents a
JOIN valid_times t ON t.text = a.start_time
WHERE left(t.text, 4) IN ('2016', '2021')
  AND city IN (SELECT city FROM stations)
  AND state IN (SELECT state FROM stations)
