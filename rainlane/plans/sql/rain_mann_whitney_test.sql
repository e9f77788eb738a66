-- The rank-sum test of counts on rainy against clear days. Its p-value integrates the normal density.
WITH ranked AS (
    SELECT is_rainy, count(*) OVER (PARTITION BY accident_count) AS ties,
        rank() OVER (ORDER BY accident_count) + (ties - 1) / 2 AS place
    FROM city_day_panel
), sums AS (
    SELECT count(*) FILTER (is_rainy = 1) AS n1, count(*) FILTER (is_rainy = 0) AS n0, count(*) AS n,
        if(n0 > 0, sum(place) FILTER (is_rainy = 1) - n1 * (n1 + 1) / 2, NULL) AS u,
        if(max(ties) < n, n1 * n0 / 12 * (n + 1 - sum(ties * ties - 1) / (n * (n - 1))), NULL) AS variance
    FROM ranked
), tested AS (
    SELECT *, u - n1 * n0 / 2 AS shift,
        CASE WHEN abs(shift) <= 0.5 THEN 0 ELSE shift - sign(shift) / 2 END / sqrt(variance) AS z
    FROM sums
), tails AS (
    SELECT *,
        sqrt(2 / pi()) * list_sum([exp(s / 8 - (abs(z) + exp(s / 8)) ^ 2 / 2) / 8 FOR s IN range(-320, 40)]) AS tail
    FROM tested
)
SELECT n1, n0, u, z, if(tail < 1e-300, 0, tail) AS p_value, (tail < 0.05) IS TRUE AS reject_null FROM tails
