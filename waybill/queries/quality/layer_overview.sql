-- with: raw_logs, curated_rows
WITH every_row AS (
    SELECT 'raw_' || event_type AS table_name, event_id, event_tmst, meta_insert_tmst FROM raw_logs
    UNION ALL SELECT 'quarantine_log', event_id, event_tmst, meta_insert_tmst FROM quarantine_log
    UNION ALL SELECT 'cln_' || event_type, event_id, event_tmst, meta_insert_tmst
    FROM (FROM cln_shipment_status UNION ALL FROM cln_shipment_products)
    UNION ALL SELECT table_name, row_uuid, meta_source_tmst, meta_insert_tmst FROM curated_rows
)
SELECT
    table_name, count(event_id) AS n_rows, count(DISTINCT event_id) AS n_keys,
    min(event_tmst) AS first_event_tmst, max(event_tmst) AS last_event_tmst,
    max(meta_insert_tmst) AS last_insert_tmst
FROM unnest([
    'raw_shipment_status', 'raw_shipment_products', 'quarantine_log', 'cln_shipment_status',
    'cln_shipment_products', 'cur_shipment', 'cur_shipment_product', 'cur_shipment_status'
]) AS names(table_name)
LEFT JOIN every_row USING (table_name)
GROUP BY ALL
