-- Pending files and quarantined payloads, with their JSON if they have any.
SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS doc
FROM (
    SELECT file_path AS text_id, event_type, content FROM landing_files
    UNION ALL
    SELECT quarantine_id::VARCHAR, event_type, payload FROM quarantine_log
)
WHERE event_type IN ('shipment_status', 'shipment_products')
