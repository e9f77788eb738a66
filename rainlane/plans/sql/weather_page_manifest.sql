-- The page of every station and day of the download year.
WITH days AS (
    SELECT station, unnest(range(DATE '2014-07-01', DATE '2015-07-01', INTERVAL 1 DAY))::date AS date FROM stations
)
SELECT station, date,
    'http://weather.example/history/airport/' || station || strftime(date, '/%Y/%-m/%-d/DailyHistory.html') AS url,
    station || strftime(date, '/%Y-%-m-%-d.html') AS file_path
FROM days
