SELECT 'cur_shipment' AS table_name, column_name, column_type FROM (DESCRIBE cur_shipment)
UNION ALL
SELECT 'cur_shipment_product', column_name, column_type FROM (DESCRIBE cur_shipment_product)
UNION ALL
SELECT 'cur_shipment_status', column_name, column_type FROM (DESCRIBE cur_shipment_status)
