-- The station-days of the accepted pages.
SELECT * EXCLUDE (fetch_id, is_accepted) FROM newest_pages WHERE is_accepted
