-- Analysis of variance of severity across day types. Its p-value integrates the F density.
WITH centred AS (
    SELECT day_type, average_severity AS value,
        avg(value) OVER () AS grand_mean, avg(value) OVER (PARTITION BY day_type) AS group_mean
    FROM typed_days
), tested AS (
    SELECT count(*) AS city_days, count(DISTINCT day_type)::int AS group_count,
        (group_count - 1) / 2 AS a, (city_days - group_count) / 2 AS b,
        if(group_count > 1 AND count(DISTINCT (day_type, value)) > group_count,
            sum((group_mean - grand_mean) ^ 2) / a / (sum((value - group_mean) ^ 2) / b), NULL) AS f
    FROM centred
), tails AS (
    SELECT *, CASE WHEN f IS NOT NULL THEN exp(lgamma(a + b) - lgamma(a) - lgamma(b)) * (a / b) ^ a * list_sum([
        exp(s / 8 + (a - 1) * ln(f + exp(s / 8)) - (a + b) * ln(1 + a / b * (f + exp(s / 8)))) / 8
        FOR s IN range(-640, 640)]) END AS tail
    FROM tested
)
SELECT city_days, group_count, f AS f_statistic,
    if(tail < 1e-300, 0, tail) AS p_value, (tail < 0.05) IS TRUE AS reject_null
FROM tails
