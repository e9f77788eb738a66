-- Dates, size, class shares and balancing weights of both sides of the split.
SELECT split, min(date) AS first_date, max(date) AS last_date, count(*) AS row_count,
    avg(high_severity_flag) AS positive_share, avg(1 - high_severity_flag) AS negative_share,
    if(split = 'train', 1 / count(DISTINCT high_severity_flag) / nullif(positive_share, 0), NULL) AS positive_weight,
    if(split = 'train', 1 / count(DISTINCT high_severity_flag) / nullif(negative_share, 0), NULL) AS negative_weight
FROM split_panel
GROUP BY split
