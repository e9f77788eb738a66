-- One row per weather line and numeric column; a value that is not a finite number is null.
WITH numbers AS (
    SELECT station, COLUMNS('_temp$|_precipitation$')::double,
        try_cast(regexp_extract(record_min_temp_year, '^ *[+-]?[\d.]+ *$') AS double) AS record_min_temp_year,
        try_cast(regexp_extract(record_max_temp_year, '^ *[+-]?[\d.]+ *$') AS double) AS record_max_temp_year
    FROM station_weather
)
SELECT station, column_name, if(isfinite(number), number, NULL) AS value
FROM numbers UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (station))))
