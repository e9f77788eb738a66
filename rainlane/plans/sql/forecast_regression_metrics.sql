-- The errors of each model's predicted counts.
SELECT model_name, count(*) AS scored_rows, avg(abs(residual)) AS mae, avg(residual ^ 2) AS mse, sqrt(mse) AS rmse,
    CASE WHEN count(*) = 1 THEN NULL WHEN count(DISTINCT accident_count) = 1 THEN (mse = 0)::double
        ELSE 1 - mse / var_pop(accident_count) END AS r2
FROM forecast_outcomes
WHERE predicted_count IS NOT NULL
GROUP BY model_name
