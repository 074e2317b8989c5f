-- with: keyed_messages
SELECT
    offset_id, event_id, event_tmst, business_id AS shipment_business_id,
    technical_id AS shipment_technical_id, shipment_type, status AS shipment_status,
    status_tmst AS shipment_status_tmst,
    CASE WHEN json_type(payload, '$.event_data.carrier_code') = 'VARCHAR'
        THEN payload ->> '$.event_data.carrier_code' END AS carrier_code,
    shipment_uuid, shipment_status_uuid
FROM keyed_messages WHERE layer = 'raw' AND is_status
