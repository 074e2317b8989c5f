SELECT 'shipment_status' AS event_type, coalesce(max(offset_id), 0) AS last_offset
FROM raw_shipment_status
UNION ALL
SELECT 'shipment_products', coalesce(max(offset_id), 0) FROM raw_shipment_products
