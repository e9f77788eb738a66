-- Thirty equal bins of each main panel measure.
WITH ranges AS (
    SELECT column_name, list(value) AS numbers,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi,
        unnest(range(30))::int AS bin
    FROM panel_cells
    WHERE value IS NOT NULL
      AND column_name IN ('accident_count', 'average_severity', 'high_severity_flag', 'temperature', 'precipitation')
    GROUP BY column_name
)
SELECT column_name, bin, lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
    len([x FOR x IN numbers IF least(floor(30 * (x - lo) / (hi - lo)), 29) = bin]) AS value_count
FROM ranges
