-- The three main tests, over the panel and per city.
SELECT scope, city, state,
    CASE flag WHEN 'is_rainy' THEN 'rain_count' WHEN 'is_holiday' THEN 'holiday_severity'
        ELSE 'precipitation_count' END AS test,
    n1, n0, statistic, df, p_value, reject_null
FROM student_tests
WHERE scope <> 'known' AND method <> 'pearson'
