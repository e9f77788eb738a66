-- Ten equal bins of the daily counts, for rainy and for clear days.
WITH ranges AS (
    SELECT is_rainy, list(accident_count::double) AS numbers,
        min(accident_count)::double - if(min(accident_count) = max(accident_count), 0.5, 0) AS lo,
        max(accident_count)::double + if(min(accident_count) = max(accident_count), 0.5, 0) AS hi,
        unnest(range(10))::int AS bin
    FROM city_day_panel
    GROUP BY is_rainy
)
SELECT is_rainy, bin, lo + bin * (hi - lo) / 10 AS bin_low, lo + (bin + 1) * (hi - lo) / 10 AS bin_high,
    len([x FOR x IN numbers IF least(floor(10 * (x - lo) / (hi - lo)), 9) = bin]) AS value_count
FROM ranges
