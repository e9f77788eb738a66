-- The three main tests for each city.
SELECT * EXCLUDE (scope) FROM main_tests WHERE scope = 'city'
