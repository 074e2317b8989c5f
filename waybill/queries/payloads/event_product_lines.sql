-- with: message_lines
SELECT offset_id, line_no, event_id, product_id, product_qty, shipment_uuid, shipment_product_uuid
FROM message_lines WHERE layer = 'raw'
