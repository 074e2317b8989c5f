-- with: staged_rows
SELECT DISTINCT
    shipment_product_uuid, meta_root_business_key, product_id, product_qty,
    offset_id AS latest_offset_id, if(len(elements) = 0, 'emptied', 'dropped') AS reason
FROM cur_shipment_product JOIN staged_rows ON staged_rows.shipment_uuid = meta_root_business_key
WHERE NOT is_status AND NOT list_contains(
    payload ->> '$.event_data.products[*].shipment_product_uuid', shipment_product_uuid
)
