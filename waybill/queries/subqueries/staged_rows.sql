-- The last cleansed row per shipment and, for statuses, event name, with the files of all of them.
-- with: cleansed_rows
FROM cleansed_rows
JOIN (
    SELECT
        is_status, max(offset_id) AS offset_id,
        flatten(list(paths)).list_distinct().list_reverse_sort().array_to_string(',') AS staged_paths
    FROM cleansed_rows
    GROUP BY shipment_uuid, is_status, if(is_status, event_name, '')
) USING (is_status, offset_id)
