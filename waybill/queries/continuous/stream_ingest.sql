-- Offsets depend on the micro-batches, so they are not stated here.
-- with: judged_files
SELECT file_path, event_type, if(is_valid, 'raw', 'quarantine') AS destination, event_id, event_tmst
FROM judged_files
