-- with: cleansed_rows, model_headers
SELECT
    shipment_uuid, shipment_business_id,
    technical_id AS batch_technical_id, batch.shipment_type AS batch_type, event_tmst AS batch_tmst,
    shipment_technical_id AS model_technical_id, model_headers.shipment_type AS model_type,
    meta_source_tmst AS model_tmst
FROM model_headers
JOIN (
    FROM cleansed_rows
    QUALIFY row_number() OVER (PARTITION BY shipment_uuid ORDER BY is_status, offset_id DESC) = 1
) AS batch USING (shipment_uuid)
WHERE batch_technical_id != model_technical_id OR batch_type != model_type
