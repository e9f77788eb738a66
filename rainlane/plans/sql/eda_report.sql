-- Every number of the ten exploration tables, one to a row.
WITH wide AS (
    SELECT 'panel_missingness' AS section, column_name AS item, * EXCLUDE (column_name, data_type)
    FROM panel_missingness
    UNION ALL BY NAME
    SELECT 'panel_numeric_profile' AS section, column_name AS item, * EXCLUDE (column_name) FROM panel_numeric_profile
    UNION ALL BY NAME
    SELECT 'panel_text_profile' AS section, column_name AS item, * EXCLUDE (column_name, top_value)
    FROM panel_text_profile
    UNION ALL BY NAME
    SELECT 'panel_histograms' AS section, column_name || '|' || bin AS item, * EXCLUDE (column_name, bin)
    FROM panel_histograms
    UNION ALL BY NAME
    SELECT 'city_summary' AS section, city || '|' || state AS item, * EXCLUDE (city, state) FROM city_summary
    UNION ALL BY NAME
    SELECT 'panel_correlations' AS section, column_x || '|' || column_y AS item, pair_count, r FROM panel_correlations
    UNION ALL BY NAME
    SELECT 'mean_by_month' AS section, month::text AS item, * EXCLUDE (month) FROM mean_by_month
    UNION ALL BY NAME
    SELECT 'mean_by_season' AS section, season AS item, * EXCLUDE (season) FROM mean_by_season
    UNION ALL BY NAME
    SELECT 'weekend_holiday_stats' AS section, segment || '|' || flag AS item, * EXCLUDE (segment, flag)
    FROM weekend_holiday_stats
    UNION ALL BY NAME
    SELECT 'rain_box_stats' AS section, is_rainy::text AS item, * EXCLUDE (is_rainy) FROM rain_box_stats
), measures(section, names) AS (
    VALUES
        ('panel_missingness', ['row_count', 'non_null_count', 'missing_fraction', 'missing_rank']),
        ('panel_numeric_profile', ['value_count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']),
        ('panel_text_profile', ['value_count', 'distinct_count', 'top_count']),
        ('panel_histograms', ['bin_low', 'bin_high', 'value_count']),
        ('city_summary', ['total_accidents', 'mean_daily_accidents', 'mean_severity', 'city_rank']),
        ('panel_correlations', ['pair_count', 'r']),
        ('mean_by_month', ['city_days', 'mean_count']),
        ('mean_by_season', ['season_order', 'city_days', 'mean_count']),
        ('weekend_holiday_stats', ['city_days', 'mean_count', 'median_count']),
        ('rain_box_stats', ['city_days', 'q1', 'median', 'q3', 'whisker_low', 'whisker_high', 'outlier_count'])
), cells AS (
    SELECT *
    FROM (SELECT section, item, COLUMNS(* EXCLUDE (section, item))::double FROM wide)
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (section, item))))
)
SELECT cells.* FROM cells JOIN measures USING (section) WHERE list_contains(names, measure)
