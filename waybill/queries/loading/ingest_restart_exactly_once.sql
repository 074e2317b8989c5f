-- with: judged_files
SELECT
    file_path, event_type, if(is_valid, 'raw', 'quarantine') AS destination,
    if(arrived_at < TIMESTAMPTZ '2026-10-01 00:00:00Z', 1, 2) AS load_no,
    CASE WHEN is_valid THEN
        row_number() OVER (PARTITION BY event_type, is_valid ORDER BY load_no, file_path)
    END AS offset_id
FROM judged_files
