-- Filled, distinct and most frequent values of the panel's text columns.
WITH cells AS (
    SELECT unnest(['city', 'state', 'season']) AS column_name, unnest([city, state, season]) AS value
    FROM city_day_panel
), tally AS (
    SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::bigint AS value_count, count(value) AS distinct_count,
    first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM unnest(['city', 'state', 'season']) AS names(column_name)
LEFT JOIN tally USING (column_name)
GROUP BY column_name
