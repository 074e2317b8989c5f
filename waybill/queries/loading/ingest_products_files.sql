-- with: appended_rows
FROM appended_rows WHERE event_type = 'shipment_products'
