-- What feature preparation learns about each candidate feature.
WITH train AS (
    SELECT * FROM split_panel WHERE split = 'train'
), numbers AS (
    SELECT {missing: count(*) - count(COLUMNS(*)), fill: median(COLUMNS(*)::double)}
    FROM (
        SELECT month, day_of_week, is_weekend, is_holiday, temperature, precipitation, is_rainy,
            accident_count_lag1, prior_count_mean
        FROM train
    )
), seasons AS (
    SELECT season, count(*) AS n FROM train GROUP BY season
)
SELECT feature, if(learned.fill IS NULL, 'dropped', 'used') AS status, learned.missing AS missing_count,
    learned.fill AS fill_number, NULL::text AS fill_text, NULL::text AS categories
FROM numbers UNPIVOT (learned FOR feature IN (COLUMNS(*)))
UNION ALL
SELECT 'season', if(count(*) = 0, 'dropped', 'used'), 0, NULL,
    first(season ORDER BY n DESC, season), string_agg(season, ',' ORDER BY season)
FROM seasons
UNION ALL
SELECT unnest(['is_snowy', 'low_visibility']), 'absent', NULL, NULL, NULL, NULL
