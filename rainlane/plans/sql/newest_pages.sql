-- The newest download of every well-named page, its values and whether they are accepted.
-- It cuts the page at closing tags, so it holds for pages without nested tables or comments.
WITH named AS (
    SELECT fetch_id, split_part(file_path, '/', 1) AS station,
        try_cast(split_part(split_part(file_path, '/', 2), '.', 1) AS date) AS date,
        split_part(regexp_extract(html, '(?s)\sid=["'']?historyTable["''\s>].*'), '</table>', 1) AS body
    FROM station_pages
    WHERE regexp_full_match(file_path, '[^/]+/\d{4}-[1-9]\d?-[1-9]\d?\.html')
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY file_path)
), cut AS (
    SELECT *,
        [trim(text)
            FOR text IN regexp_extract_all(body, '["''=\s]wx-value(?:["''\s][^>]*)?>([^<]*)</span>', 1)] AS spans,
        [trim(regexp_extract(cell, '[^(]*$'), ') ')
            FOR cell IN regexp_extract_all(body, '(?s)<td(.*?)</td>', 1)] AS cells
    FROM named
    WHERE date IS NOT NULL
), numbers AS (
    SELECT *,
        [if(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS int), NULL) FOR text IN spans] AS whole,
        [if(regexp_full_match(text, '[+-]?[\d.]+'), try_cast(text AS double), NULL) FOR text IN spans] AS amounts,
        [if(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS int), NULL) FOR text IN cells] AS years
    FROM cut
)
SELECT station, date, fetch_id,
    whole[1] AS actual_mean_temp, whole[6] AS actual_min_temp, whole[3] AS actual_max_temp,
    whole[7] AS average_min_temp, whole[4] AS average_max_temp,
    whole[8] AS record_min_temp, whole[5] AS record_max_temp,
    years[14] AS record_min_temp_year, years[10] AS record_max_temp_year,
    if(spans[10] = 'T', 0, amounts[10]) AS actual_precipitation,
    amounts[11] AS average_precipitation, amounts[12] AS record_precipitation,
    (len(cells) >= 14
        AND record_min_temp_year IS DISTINCT FROM -1 AND record_max_temp_year IS DISTINCT FROM -1
        AND record_max_temp >= actual_max_temp AND record_max_temp >= average_max_temp
        AND record_min_temp <= actual_min_temp AND record_min_temp <= average_min_temp
        AND record_precipitation >= actual_precipitation
        AND record_precipitation >= average_precipitation) IS TRUE AS is_accepted
FROM numbers
