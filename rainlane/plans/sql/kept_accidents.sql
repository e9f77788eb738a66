-- All columns of the accidents that the analysis covers.
SELECT *
FROM dated_accidents
WHERE year(date) BETWEEN 2016 AND 2021
  AND severity IS NOT NULL
  AND city IN (SELECT city FROM stations)
  AND state IN (SELECT state FROM stations)
