-- with: cleansed_rows, staged_rows
SELECT
    shipment_uuid, business_id AS shipment_business_id, technical_id AS shipment_technical_id,
    shipment_type, path AS meta_source_latest_file_path, streams AS meta_source_event_type_lst,
    all_paths AS meta_source_file_path_lst, event_tmst AS meta_source_tmst,
    meta_latest_sp_offset_id, meta_latest_ss_offset_id
FROM staged_rows
JOIN (
    SELECT
        shipment_uuid, string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS streams,
        array_to_string(list_sort(list_distinct(flatten(list(paths)))), ',') AS all_paths,
        max(offset_id) FILTER (NOT is_status) AS meta_latest_sp_offset_id,
        max(offset_id) FILTER (is_status) AS meta_latest_ss_offset_id
    FROM cleansed_rows GROUP BY shipment_uuid
) USING (shipment_uuid)
QUALIFY row_number() OVER (
    PARTITION BY shipment_uuid ORDER BY event_tmst DESC, is_status DESC, offset_id
) = 1
