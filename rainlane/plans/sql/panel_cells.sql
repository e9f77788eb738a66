-- One row per panel row and numeric or date column.
WITH numbers AS (
    SELECT (date - DATE '1970-01-01')::double AS date, COLUMNS(* EXCLUDE (city, state, date, season))::double
    FROM city_day_panel
)
SELECT * FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
