-- The raw rows that the next load appends to the stored logs.
-- with: judged_files, last_offsets
SELECT
    last_offset + row_number() OVER (PARTITION BY event_type ORDER BY file_path) AS offset_id,
    event_id, event_tmst, event_name, event_type, content AS payload,
    file_path AS meta_source_file_path
FROM judged_files JOIN last_offsets USING (event_type)
WHERE is_valid AND NOT was_loaded
