FROM raw_shipment_status UNION ALL BY NAME FROM raw_shipment_products
