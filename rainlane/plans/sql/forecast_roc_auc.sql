-- Each model's ROC area, from the positives' average ranks.
WITH ranked AS (
    SELECT model_name, label, rank() OVER (PARTITION BY model_name ORDER BY risk_score)
        + (count(*) OVER (PARTITION BY model_name, risk_score) - 1) / 2 AS place
    FROM forecast_outcomes
    WHERE risk_score IS NOT NULL
)
SELECT model_name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(place * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY model_name
