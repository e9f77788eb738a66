-- The bias-corrected skew of the accident and weather measures.
WITH padded AS (SELECT * FROM rates_and_weather UNION ALL BY NAME SELECT NULL AS snow)
SELECT column_name, count(value) AS value_count,
    CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE skewness(value) END AS skewness
FROM padded UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
