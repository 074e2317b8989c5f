-- with: messages
WITH kept AS (
    FROM messages WHERE layer = 'raw'
    QUALIFY offset_id = max(offset_id) OVER (PARTITION BY event_type, event_id)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY event_tmst, is_status, offset_id)
        AS place
    FROM kept
),
versions AS (
    SELECT
        business_id, technical_id, shipment_type, count(*) AS n_events,
        min(place) AS first_place, min(event_tmst) AS valid_from
    FROM (
        SELECT *, place - row_number() OVER (
            PARTITION BY business_id, technical_id, shipment_type ORDER BY place
        ) AS series
        FROM placed
    )
    GROUP BY business_id, technical_id, shipment_type, series
)
SELECT
    business_id AS shipment_business_id, row_number() OVER in_order AS version_no,
    technical_id AS shipment_technical_id, shipment_type, n_events, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY business_id ORDER BY first_place)
