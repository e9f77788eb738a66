-- Each model's four outcome counts at its best threshold.
SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted, threshold,
    unnest([tn, fp, fn, tp]) AS row_count
FROM forecast_threshold_sweep
WHERE is_best
