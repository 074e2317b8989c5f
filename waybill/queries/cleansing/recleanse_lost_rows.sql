-- with: job_rows, cleansed_rows
WITH lost AS (
    FROM job_rows AS raw
    WHERE layer = 'raw' AND NOT is_waiting AND NOT EXISTS (
        FROM cleansed_rows AS cleansed
        WHERE cleansed.event_type = raw.event_type AND cleansed.event_id = raw.event_id
            AND list_contains(string_split(cleansed.raw_offset_id_lst, ','), raw.offset_id::VARCHAR)
    )
)
SELECT
    event_type, event_id, max(offset_id) AS raw_offset_id,
    last(path ORDER BY offset_id, layer = 'cleansed') AS meta_source_file_path,
    flatten(list(coalesce(string_split(raw_offset_id_lst, ',')::BIGINT[], [offset_id])))
        .list_distinct().list_reverse_sort().array_to_string(',') AS raw_offset_id_lst,
    flatten(list(coalesce(paths, [path])))
        .list_distinct().list_reverse_sort().array_to_string(',') AS meta_source_file_path_lst
FROM (FROM lost UNION ALL FROM cleansed_rows SEMI JOIN lost USING (event_type, event_id))
GROUP BY event_type, event_id
