-- with: cleansed_from_nothing
SELECT * EXCLUDE (layer) FROM cleansed_from_nothing WHERE layer = 'landing'
