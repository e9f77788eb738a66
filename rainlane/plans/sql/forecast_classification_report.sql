-- Each model's precision, recall and F1 per class and on average.
WITH tallies AS (
    SELECT model_name, class,
        sum(row_count) FILTER (actual = class AND predicted = class) AS correct,
        sum(row_count) FILTER (predicted = class) AS called,
        sum(row_count) FILTER (actual = class)::bigint AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM forecast_confusion_matrix)
    GROUP BY ALL
), classes AS (
    SELECT *, if(called = 0, 0, correct / called) AS p, if(support = 0, 0, correct / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM tallies
    WHERE called + support > 0
)
SELECT model_name, class::text AS entry, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT model_name, unnest(['accuracy', 'macro avg', 'weighted avg']),
    unnest([NULL, avg(p), weighted_avg(p, support)]),
    unnest([NULL, avg(r), weighted_avg(r, support)]),
    unnest([sum(correct) / sum(support), avg(f), weighted_avg(f, support)]),
    sum(support)::bigint
FROM classes
GROUP BY model_name
