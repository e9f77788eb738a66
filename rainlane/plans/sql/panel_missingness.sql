-- Each panel column's type and missing share, worst first.
WITH filled AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM city_day_panel)
SELECT column_name,
    CASE WHEN column_name IN ('city', 'state', 'season') THEN 'string'
         WHEN column_name = 'date' THEN 'date'
         WHEN column_name = 'accident_count' THEN 'bigint'
         WHEN column_name IN ('average_severity', 'temperature', 'precipitation',
                              'accident_count_lag1', 'accident_count_7d_ma') THEN 'double'
         ELSE 'int' END AS data_type,
    row_count, non_null_count,
    (row_count - non_null_count) / nullif(row_count, 0) AS missing_fraction,
    row_number() OVER (ORDER BY non_null_count, column_name)::int AS missing_rank
FROM filled UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
