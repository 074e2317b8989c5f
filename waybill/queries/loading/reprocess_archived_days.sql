-- with: judged_files, last_offsets, raw_logs
SELECT
    event_type,
    last_offset + row_number() OVER (PARTITION BY event_type ORDER BY file_path) AS offset_id,
    event_id, event_tmst, file_path AS meta_source_file_path,
    (
        SELECT count(*) FROM raw_logs
        WHERE raw_logs.event_type = judged_files.event_type
            AND raw_logs.meta_source_file_path = file_path
    ) AS n_earlier_loads
FROM judged_files JOIN last_offsets USING (event_type)
WHERE is_valid AND dt BETWEEN DATE '2026-09-17' AND DATE '2026-10-07'
