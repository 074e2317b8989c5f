-- with: cleansed_rows
SELECT
    shipment_status_uuid, shipment_uuid, status AS shipment_status,
    status_tmst AS shipment_status_tmst, path AS meta_source_latest_file_path,
    files.list_distinct().list_reverse_sort().array_to_string(',') AS meta_source_file_path_lst,
    event_tmst AS meta_source_tmst, offset_id AS meta_raw_offset_id
FROM cleansed_rows
JOIN (
    SELECT shipment_status_uuid, max(offset_id) AS offset_id, flatten(list(paths)) AS files
    FROM cleansed_rows GROUP BY shipment_status_uuid
) USING (shipment_status_uuid, offset_id)
