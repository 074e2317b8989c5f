-- with: faults
SELECT file_path, line_no::INT AS line_no, field, rule
FROM faults JOIN landing_files ON file_path = text_id WHERE line_no IS NOT NULL
