-- The earliest four fifths of the city-days train, and the rest test.
SELECT city, state, date, split FROM split_panel
