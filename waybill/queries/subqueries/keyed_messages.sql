-- with: messages, uuids
SELECT messages.*, shipments.uuid AS shipment_uuid, statuses.uuid AS shipment_status_uuid
FROM messages
JOIN uuids AS shipments ON shipments.key_text = business_id
LEFT JOIN uuids AS statuses ON statuses.key_text = business_id || status
