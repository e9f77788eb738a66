-- The test for a linear relation between precipitation and count.
SELECT n1 AS pair_count, statistic AS r, p_value, reject_null
FROM student_tests
WHERE scope = 'all' AND method = 'pearson'
