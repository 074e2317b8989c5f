-- with: messages
WITH RECURSIVE uses AS (
    SELECT DISTINCT event_type, event_id, business_id FROM messages WHERE layer = 'raw'
),
links AS (
    SELECT DISTINCT uses.business_id, other.business_id AS neighbour
    FROM uses JOIN uses AS other USING (event_type, event_id)
),
reached(business_id, origin) AS (
    SELECT business_id, business_id FROM uses
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (business_id) WHERE origin < neighbour
)
SELECT
    business_id AS shipment_business_id, min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY business_id
