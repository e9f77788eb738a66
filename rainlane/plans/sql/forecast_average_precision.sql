-- Each model's precision at the score of a positive, averaged over the positives.
WITH ranked AS (
    SELECT model_name, label, avg(label) OVER (PARTITION BY model_name ORDER BY risk_score DESC) AS precision
    FROM forecast_outcomes
    WHERE risk_score IS NOT NULL
)
SELECT model_name, count(*) AS scored_rows, count(*) FILTER (label = 1) AS positives,
    coalesce(avg(precision) FILTER (label = 1), 0) AS average_precision
FROM ranked
GROUP BY model_name
