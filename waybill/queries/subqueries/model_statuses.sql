-- with: staged_rows
SELECT
    shipment_status_uuid, shipment_uuid, status AS shipment_status,
    status_tmst AS shipment_status_tmst, path AS meta_source_latest_file_path,
    staged_paths AS meta_source_file_path_lst, event_tmst AS meta_source_tmst,
    offset_id AS meta_raw_offset_id
FROM staged_rows
WHERE is_status
QUALIFY offset_id = max(offset_id) OVER (PARTITION BY shipment_status_uuid)
