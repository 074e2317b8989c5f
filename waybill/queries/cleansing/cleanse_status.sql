-- with: cleansed_after_backlog
SELECT * EXCLUDE (event_type, product_uuids)
FROM cleansed_after_backlog WHERE event_type = 'shipment_status'
