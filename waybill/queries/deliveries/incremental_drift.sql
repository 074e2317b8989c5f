-- with: messages
WITH sides AS (
    SELECT 'incremental_only' AS side, * FROM messages WHERE layer = 'raw'
    UNION ALL
    SELECT 'rebuild_only', * FROM messages WHERE layer = 'raw'
    QUALIFY offset_id = max(offset_id) OVER (PARTITION BY event_type, event_id)
),
facts AS (
    SELECT side, 'shipment' AS entity, business_id AS shipment_business_id, '' AS detail FROM sides
    UNION SELECT side, 'status', business_id, status FROM sides WHERE is_status
    UNION SELECT side, 'product', business_id, unnest(elements) ->> '$.product_id'
    FROM (
        FROM sides WHERE NOT is_status
        QUALIFY offset_id = max(offset_id) OVER (PARTITION BY side, business_id)
    )
)
SELECT entity, shipment_business_id, detail, min(side) AS side
FROM facts GROUP BY ALL HAVING count(*) = 1
