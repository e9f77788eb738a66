-- Every date or time text of the input tables that is a real time, with that time and its day.
WITH texts AS (
    SELECT start_time AS text FROM accidents
    UNION SELECT end_time FROM accidents
    UNION SELECT obs_date FROM station_weather
    UNION SELECT holiday_date FROM holidays
), parts AS (
    SELECT text, regexp_extract(text,
        '^ *(\d{4}-\d\d?-\d\d?)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d+))?)? *$',
        ['day', 'clock', 'fraction']) AS part
    FROM texts
), times AS (
    SELECT text, try_cast(
        part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00')
            || '.' || rpad(coalesce(part.fraction, ''), 6, '0') AS timestamp) AS time
    FROM parts
    WHERE part.day >= '0001'
)
SELECT text, time, time::date AS date FROM times WHERE time IS NOT NULL
