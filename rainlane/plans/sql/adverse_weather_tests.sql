-- Welch tests of rain, snow and low visibility on the days where the reading is known.
SELECT flag, measure, n1, n0, mean1, mean0, statistic, df, p_value, reject_null FROM student_tests WHERE scope = 'known'
