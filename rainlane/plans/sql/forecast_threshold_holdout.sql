-- Each model's yearly macro F1 at the best threshold of its previous year with forecasts.
WITH calls AS (
    SELECT model_name, year(date)::int AS year, step / 20 AS threshold, label, (risk_score >= step / 20)::int AS call
    FROM (SELECT *, unnest(range(1, 20)) AS step FROM forecast_outcomes WHERE risk_score IS NOT NULL)
), scored AS (
    SELECT model_name, year, threshold, list_avg([
        2 * sum(label * call) / nullif(sum(label + call), 0),
        2 * sum((1 - label) * (1 - call)) / nullif(sum(2 - label - call), 0)]) AS macro_f1
    FROM calls
    GROUP BY ALL
), best AS (
    SELECT model_name, year, max(macro_f1) AS best_macro_f1,
        lag(year) OVER years AS tuned_on,
        lag(first(threshold ORDER BY macro_f1::decimal(15, 14) DESC, threshold)) OVER years AS threshold
    FROM scored
    GROUP BY model_name, year
    WINDOW years AS (PARTITION BY model_name ORDER BY year)
)
SELECT model_name, year, tuned_on, threshold, macro_f1, best_macro_f1
FROM best
JOIN scored USING (model_name, year, threshold)
