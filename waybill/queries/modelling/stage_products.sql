-- with: staged_rows
SELECT
    shipment_uuid AS meta_root_business_key, raw_offset_id, event_name, event_tmst, payload_cln,
    path AS meta_source_latest_file_path, event_type AS meta_source_event_type_lst,
    staged_paths AS meta_source_file_path_lst
FROM staged_rows WHERE NOT is_status
