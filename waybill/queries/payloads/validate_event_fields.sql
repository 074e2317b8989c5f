-- with: faults
SELECT file_path, field, event_type, rule
FROM faults JOIN landing_files ON file_path = text_id WHERE line_no IS NULL
