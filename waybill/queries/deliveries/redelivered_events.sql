-- with: messages
SELECT
    event_type, event_id, count(*) AS n_deliveries, count(DISTINCT path) AS n_paths,
    count(DISTINCT business_id) AS n_shipments,
    min(offset_id) AS first_offset_id, max(offset_id) AS last_offset_id,
    CASE WHEN n_shipments > 1 THEN 'moved' WHEN count(DISTINCT payload) > 1 THEN 'changed'
        ELSE 'copy' END AS kind,
    arg_max(event_tmst, offset_id) < max(event_tmst) AS winner_is_stale
FROM messages WHERE layer = 'raw'
GROUP BY event_type, event_id HAVING count(*) > 1
