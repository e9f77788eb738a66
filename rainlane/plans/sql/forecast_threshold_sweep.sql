-- Each model's outcome counts and macro F1 at 19 thresholds.
WITH counts AS (
    SELECT model_name, step::int AS step, step / 20 AS threshold,
        count(*) FILTER (label = 1 AND risk_score >= step / 20) AS tp,
        count(*) FILTER (label = 0 AND risk_score >= step / 20) AS fp,
        count(*) FILTER (label = 1 AND risk_score < step / 20) AS fn,
        count(*) FILTER (label = 0 AND risk_score < step / 20) AS tn
    FROM (SELECT *, unnest(range(1, 20)) AS step FROM forecast_outcomes WHERE risk_score IS NOT NULL)
    GROUP BY ALL
), scored AS (
    SELECT *, list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)]) AS macro_f1
    FROM counts
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY macro_f1::decimal(15, 14) DESC, step) = 1 AS is_best
FROM scored
