-- The rows of the three stored curated tables, copies included.
SELECT 'cur_shipment' AS table_name, shipment_uuid AS row_uuid, * FROM cur_shipment
UNION ALL BY NAME
SELECT 'cur_shipment_product' AS table_name, shipment_product_uuid AS row_uuid, *
FROM cur_shipment_product
UNION ALL BY NAME
SELECT 'cur_shipment_status' AS table_name, shipment_status_uuid AS row_uuid, *
FROM cur_shipment_status
