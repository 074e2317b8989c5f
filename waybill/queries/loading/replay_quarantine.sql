-- with: faults, raw_logs, last_offsets
SELECT
    quarantine_id, event_type,
    last_offset + row_number() OVER (PARTITION BY event_type ORDER BY quarantine_id) AS offset_id,
    event_id, event_tmst, meta_source_file_path
FROM (
    FROM quarantine_log
    QUALIFY quarantine_id = max(quarantine_id) OVER (PARTITION BY event_type, meta_source_file_path)
)
ANTI JOIN raw_logs USING (event_type, meta_source_file_path)
JOIN last_offsets USING (event_type)
WHERE quarantine_id::VARCHAR NOT IN (SELECT text_id FROM faults)
