FROM (
    SELECT
        'cur_shipment' AS table_name, 'shipment_type' AS column_name, shipment_type AS found_value,
        count(*) AS n_rows, shipment_type IN ('ecommerce', 'wholesale', 'return') AS accepted
    FROM cur_shipment GROUP BY shipment_type
    UNION ALL
    SELECT
        'cur_shipment_status', 'shipment_status', shipment_status,
        count(*), shipment_status IN ('start', 'complete', 'cancel')
    FROM cur_shipment_status GROUP BY shipment_status
    UNION ALL
    SELECT 'run_history', 'status', status, count(*), status IN ('success', 'failed')
    FROM run_history GROUP BY status
)
WHERE found_value IS NOT NULL
