-- with: cleansed_after_backlog
SELECT * EXCLUDE (event_type, shipment_status_uuid)
FROM cleansed_after_backlog WHERE event_type = 'shipment_products'
