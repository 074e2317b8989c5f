-- with: staged_rows, message_lines
SELECT
    shipment_product_uuid, line.shipment_uuid, product_id, product_qty,
    line.path AS meta_source_latest_file_path, staged_paths AS meta_source_file_path_lst,
    line.event_tmst AS meta_source_tmst, offset_id AS meta_raw_offset_id
FROM staged_rows JOIN message_lines AS line USING (layer, offset_id)
WHERE NOT is_status
QUALIFY row_number() OVER (PARTITION BY shipment_product_uuid ORDER BY offset_id DESC, line_no DESC) = 1
