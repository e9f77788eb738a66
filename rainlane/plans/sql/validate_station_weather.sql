-- The rules that each weather line breaks.
-- NaN is found by its text, because DuckDB may answer isnan from file statistics that leave NaN out.
WITH lines AS (
    SELECT * REPLACE (
        if(actual_precipitation::text LIKE '%nan', NULL, actual_precipitation) AS actual_precipitation,
        if(average_precipitation::text LIKE '%nan', NULL, average_precipitation) AS average_precipitation,
        if(record_precipitation::text LIKE '%nan', NULL, record_precipitation) AS record_precipitation)
    FROM station_weather
), judged AS (
    SELECT station, line_no, concat_ws(',',
        CASE WHEN list_count([actual_min_temp, actual_max_temp, average_min_temp, average_max_temp, record_min_temp,
            record_max_temp, actual_precipitation, average_precipitation, record_precipitation]) < 9
            THEN 'missing_value' END,
        CASE WHEN list_has_any([trim(record_min_temp_year), trim(record_max_temp_year)], ['-1', '-1.0'])
            THEN 'unknown_year' END,
        CASE WHEN record_max_temp < actual_max_temp OR record_max_temp < average_max_temp THEN 'record_max' END,
        CASE WHEN record_min_temp > actual_min_temp OR record_min_temp > average_min_temp THEN 'record_min' END,
        CASE WHEN actual_precipitation > record_precipitation OR average_precipitation > record_precipitation
            THEN 'record_precipitation' END) AS reasons
    FROM lines
)
SELECT station, line_no, reasons = '' AS is_valid, reasons FROM judged
