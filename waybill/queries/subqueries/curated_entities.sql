-- The curated rows that four kinds of run write; in each, a greater `turn` is processed later.
-- with: keyed_messages, message_lines, job_rows, jobs
WITH increment AS (
    FROM (
        FROM job_rows WHERE layer = 'cleansed' OR is_waiting
        UNION ALL BY NAME
        SELECT new.* FROM keyed_messages AS new JOIN jobs USING (event_type)
        WHERE new.layer = 'appended' AND jobs.layer = 'raw' AND offset_id > watermark
    )
    QUALIFY row_number() OVER (
        PARTITION BY event_type, event_id ORDER BY layer = 'cleansed', offset_id DESC
    ) = 1
),
taken AS (
    SELECT 'stream' AS run, *, row_number() OVER (ORDER BY arrived_at, path) AS turn
    FROM keyed_messages WHERE layer = 'landing'
    UNION ALL BY NAME
    SELECT 'rebuild' AS run, *, row_number() OVER (ORDER BY NOT is_status, offset_id) AS turn
    FROM keyed_messages WHERE layer = 'landing'
    QUALIFY offset_id = max(offset_id) OVER (PARTITION BY event_type, event_id)
    UNION ALL BY NAME
    SELECT 'without_day' AS run, *, row_number() OVER (ORDER BY NOT is_status, offset_id) AS turn
    FROM keyed_messages WHERE layer = 'landing' AND split_part(path, '/', 3) != 'dt=2026-10-07'
    QUALIFY offset_id = max(offset_id) OVER (PARTITION BY event_type, event_id)
    UNION ALL BY NAME
    SELECT
        'increment' AS run, increment.* EXCLUDE (turn),
        row_number() OVER (ORDER BY NOT is_status, offset_id) AS turn
    FROM increment JOIN jobs USING (event_type)
    WHERE jobs.layer = 'cleansed' AND offset_id > jobs.watermark
),
allocations AS (
    SELECT run, layer, offset_id, turn, shipment_uuid AS allocated FROM taken WHERE NOT is_status
    QUALIFY turn = max(turn) OVER (PARTITION BY run, shipment_uuid)
)
SELECT
    run, 'shipment' AS entity, shipment_uuid AS row_uuid, shipment_uuid, shipment_type AS label,
    NULL::INT AS product_qty, path AS meta_source_latest_file_path,
    (run, shipment_uuid) IN (SELECT (run, allocated) FROM allocations) AS was_allocated
FROM taken QUALIFY turn = max(turn) OVER (PARTITION BY run, shipment_uuid)
UNION ALL
SELECT run, 'status', shipment_status_uuid, shipment_uuid, status, NULL, path, false
FROM taken WHERE is_status QUALIFY turn = max(turn) OVER (PARTITION BY run, shipment_status_uuid)
UNION ALL
SELECT run, 'product', shipment_product_uuid, shipment_uuid, product_id, product_qty, path, false
FROM allocations JOIN message_lines USING (layer, offset_id)
QUALIFY row_number() OVER (PARTITION BY run, shipment_product_uuid ORDER BY turn DESC, line_no DESC) = 1
