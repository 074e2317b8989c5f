-- with: cleansed_from_nothing
SELECT * EXCLUDE (layer, event_name, meta_source_file_path)
FROM cleansed_from_nothing WHERE layer = 'raw'
