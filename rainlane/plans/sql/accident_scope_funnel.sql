-- How many raw accidents each cleaning rule removes.
WITH judged AS (
    SELECT CASE
        WHEN date IS NULL THEN 'bad_time'
        WHEN city IS NULL OR state IS NULL OR severity IS NULL THEN 'missing_field'
        WHEN year(date) NOT BETWEEN 2016 AND 2021 THEN 'outside_years'
        WHEN city NOT IN (SELECT city FROM stations) THEN 'other_city'
        WHEN state NOT IN (SELECT state FROM stations) THEN 'other_state'
        WHEN NOT EXISTS (SELECT 1 FROM stations s WHERE s.city = a.city AND s.state = a.state) THEN 'kept_unpaired'
        ELSE 'kept' END AS verdict
    FROM checked_accidents a
)
SELECT outcome, count(verdict) AS row_count, count(verdict) / nullif((SELECT count(*) FROM accidents), 0) AS share
FROM unnest(['bad_time', 'missing_field', 'outside_years', 'other_city', 'other_state', 'kept_unpaired', 'kept'])
    AS outcomes(outcome)
LEFT JOIN judged ON verdict = outcome
GROUP BY outcome
