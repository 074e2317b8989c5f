-- with: raw_logs
FROM (
    SELECT 'raw_' || event_type AS table_name, offset_id AS row_id, event_id, meta_source_file_path
    FROM raw_logs
    UNION ALL
    SELECT 'quarantine_log', quarantine_id, event_id, meta_source_file_path FROM quarantine_log
)
WHERE meta_source_file_path NOT IN (SELECT file_path FROM landing_files)
