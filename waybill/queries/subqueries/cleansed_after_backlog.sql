-- The stored cleansed tables after their raw backlogs are merged in.
-- with: job_rows, message_lines
WITH versions AS (
    FROM job_rows
    LEFT JOIN (
        SELECT layer, offset_id, string_agg(shipment_product_uuid, ',' ORDER BY line_no) AS line_keys
        FROM message_lines GROUP BY ALL
    ) USING (layer, offset_id)
    WHERE layer = 'cleansed' OR is_waiting
),
merged AS (
    SELECT
        event_type, event_id, bool_or(layer = 'raw') AS is_touched,
        last(versions ORDER BY layer = 'raw', offset_id) AS winner,
        string_agg(
            coalesce(raw_offset_id_lst, offset_id::VARCHAR), ',' ORDER BY layer DESC, offset_id DESC
        ) AS offsets,
        list_reverse_sort(list_distinct(flatten(list(coalesce(paths, [path]))))) AS all_paths,
        max(meta_insert_tmst) FILTER (layer = 'cleansed') AS inserted_at
    FROM versions GROUP BY event_type, event_id
)
SELECT
    event_type, event_id, winner.event_tmst, winner.event_name, winner.shipment_uuid,
    winner.shipment_status_uuid, coalesce(winner.line_keys, '') AS product_uuids,
    winner.offset_id AS raw_offset_id, offsets AS raw_offset_id_lst, winner.meta_source_file_path,
    if(is_touched, array_to_string(all_paths, ','), winner.meta_source_file_path_lst)
        AS meta_source_file_path_lst,
    coalesce(inserted_at, TIMESTAMPTZ '2026-11-01 00:00:00Z') AS meta_insert_tmst,
    if(is_touched, TIMESTAMPTZ '2026-11-01 00:00:00Z', winner.meta_update_tmst) AS meta_update_tmst
FROM merged
