-- The three main tests over the whole panel.
SELECT * EXCLUDE (scope, city, state) FROM main_tests WHERE scope = 'all'
