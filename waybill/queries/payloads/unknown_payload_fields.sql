-- with: raw_logs
WITH objects AS (
    SELECT event_type, offset_id, 'event' AS json_level, payload::JSON AS object,
        ['event_id', 'event_name', 'event_timestamp', 'event_data'] AS declared
    FROM raw_logs
    UNION ALL
    SELECT event_type, offset_id, 'event_data', payload -> '$.event_data',
        ['shipment_id', 'shipment_business_id', 'shipment_type']
            || if(event_type = 'shipment_status', ['status', 'status_timestamp'], ['products'])
    FROM raw_logs
    UNION ALL
    SELECT event_type, offset_id, 'line', unnest(json_extract(payload, '$.event_data.products[*]')),
        ['product_id', 'product_quantity']
    FROM raw_shipment_products
),
members AS (
    SELECT *, unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS found_type
    FROM objects
)
SELECT
    event_type, json_level, field,
    CASE WHEN found_type = 'VARCHAR' THEN 'string'
        WHEN found_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(found_type) END AS json_type,
    count(DISTINCT offset_id) AS n_events,
    min(offset_id) AS first_offset_id, max(offset_id) AS last_offset_id
FROM members WHERE NOT list_contains(declared, field) GROUP BY ALL
