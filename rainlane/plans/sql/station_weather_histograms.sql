-- Ten equal bins of each weather column per station.
WITH ranges AS (
    SELECT station, column_name, list(value) AS numbers,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi,
        unnest(range(10))::int AS bin
    FROM weather_cells
    WHERE value IS NOT NULL
    GROUP BY station, column_name
)
SELECT station, column_name, bin, lo + bin * (hi - lo) / 10 AS bin_low, lo + (bin + 1) * (hi - lo) / 10 AS bin_high,
    len([x FOR x IN numbers IF least(floor(10 * (x - lo) / (hi - lo)), 9) = bin]) AS value_count
FROM ranges
