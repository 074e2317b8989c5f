SELECT
    shipment_uuid,
    min(shipment_status_tmst) FILTER (shipment_status = 'start') AS started_at,
    min(shipment_status_tmst) FILTER (shipment_status = 'complete') AS completed_at,
    min(shipment_status_tmst) FILTER (shipment_status = 'cancel') AS cancelled_at
FROM cur_shipment_status
WHERE shipment_uuid IS NOT NULL
GROUP BY shipment_uuid
