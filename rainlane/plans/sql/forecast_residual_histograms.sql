-- Thirty equal bins of each model's residuals.
WITH ranges AS (
    SELECT model_name, list(residual) AS numbers,
        min(residual) - if(min(residual) = max(residual), 0.5, 0) AS lo,
        max(residual) + if(min(residual) = max(residual), 0.5, 0) AS hi,
        unnest(range(30))::int AS bin
    FROM forecast_outcomes
    WHERE residual IS NOT NULL
    GROUP BY model_name
)
SELECT model_name, bin, lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
    len([x FOR x IN numbers IF least(floor(30 * (x - lo) / (hi - lo)), 29) = bin]) AS value_count
FROM ranges
