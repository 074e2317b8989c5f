-- with: curated_values
SELECT table_name, column_name, value AS key_value, n_rows
FROM curated_values
WHERE n_rows > 1 AND value IS NOT NULL AND table_name || '.' || column_name IN (
    'cur_shipment.shipment_uuid', 'cur_shipment.shipment_business_id',
    'cur_shipment_product.shipment_product_uuid',
    'cur_shipment_status.shipment_status_uuid', 'cur_shipment_status.meta_raw_offset_id'
)
