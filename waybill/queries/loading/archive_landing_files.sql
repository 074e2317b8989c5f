-- with: judged_files
SELECT file_path, if(is_valid, 'archive', 'quarantine') AS destination, event_type, dt, content
FROM judged_files
