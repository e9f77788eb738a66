-- Every test that ends in a Student t value. Its p-value integrates the density numerically, on a log scale.
WITH tests AS (
    SELECT 'welch' AS method, * EXCLUDE (noise1, noise0),
        if(least(n1, n0) >= 2, (mean1 - mean0) / nullif(sqrt(noise1 + noise0), 0), NULL) AS statistic,
        if(statistic IS NULL, NULL, (noise1 + noise0) ^ 2 / (noise1 ^ 2 / (n1 - 1) + noise0 ^ 2 / (n0 - 1))) AS df,
        statistic AS t
    FROM test_cohorts
    UNION ALL BY NAME
    SELECT method, scope, city, state, n AS n1, statistic, if(statistic IS NULL, NULL, n - 2) AS df,
        if(abs(statistic) > 1 - 1e-14, 'inf', statistic * sqrt(df / abs(1 - statistic ^ 2))) AS t
    FROM precipitation_correlations UNPIVOT INCLUDE NULLS (statistic FOR method IN (spearman, pearson))
), tails AS (
    SELECT *, 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi()) * list_sum(
        [exp(s / 8 - (df + 1) / 2 * ln(1 + (abs(t) + exp(s / 8)) ^ 2 / df)) / 8 FOR s IN range(-320, 400)]) AS tail
    FROM tests
)
SELECT * EXCLUDE (t, tail), if(tail < 1e-300, 0, tail) AS p_value, (tail < 0.05) IS TRUE AS reject_null
FROM tails
