-- One row per line of every products message.
-- with: keyed_messages, uuids
SELECT
    lines.*, line ->> '$.product_id' AS product_id, uuid AS shipment_product_uuid,
    try_cast((line ->> '$.product_quantity')::DOUBLE AS INT) AS product_qty
FROM (
    SELECT
        layer, offset_id, event_id, event_tmst, arrived_at, path, business_id, shipment_uuid,
        unnest(elements) AS line, generate_subscripts(elements, 1)::INT AS line_no
    FROM keyed_messages
) AS lines
JOIN uuids ON key_text = business_id || (line ->> '$.product_id')
