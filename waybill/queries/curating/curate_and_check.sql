-- with: cleansed_rows, message_lines
WITH backlog AS (FROM cleansed_rows WHERE is_waiting),
allocations AS (
    SELECT layer, shipment_uuid, max(offset_id) AS offset_id FROM backlog WHERE NOT is_status GROUP BY ALL
),
written(table_name, row_uuid, column_name, is_missing, path) AS (
    SELECT 'cur_shipment', shipment_uuid, NULL, false, NULL FROM backlog
    UNION ALL
    SELECT 'cur_shipment_status', shipment_status_uuid, 'shipment_status_tmst', status_tmst IS NULL, path
    FROM backlog WHERE is_status
    QUALIFY offset_id = max(offset_id) OVER (PARTITION BY shipment_status_uuid)
    UNION ALL
    SELECT 'cur_shipment_product', shipment_product_uuid, 'product_qty', product_qty IS NULL, path
    FROM allocations JOIN message_lines USING (layer, shipment_uuid, offset_id)
    QUALIFY row_number() OVER (
        PARTITION BY shipment_product_uuid ORDER BY offset_id DESC, line_no DESC
    ) = 1
),
stored(table_name, row_uuid, cells) AS (
    SELECT 'cur_shipment', shipment_uuid, to_json(cur_shipment) FROM cur_shipment
    UNION
    SELECT 'cur_shipment_status', shipment_status_uuid, to_json(cur_shipment_status)
    FROM cur_shipment_status
    UNION
    SELECT 'cur_shipment_product', shipment_product_uuid, to_json(cur_shipment_product)
    FROM cur_shipment_product ANTI JOIN allocations ON allocations.shipment_uuid = meta_root_business_key
),
untouched AS (
    SELECT *, cells ->> 'meta_source_latest_file_path' AS path
    FROM stored ANTI JOIN written USING (table_name, row_uuid)
)
SELECT
    table_name, row_uuid, column_name, 'not_null' AS rule, true AS touched,
    path AS meta_source_latest_file_path
FROM written WHERE is_missing
UNION ALL
SELECT table_name, row_uuid, name, 'not_null', false, path
FROM (SELECT *, unnest(json_keys(cells)) AS name FROM untouched)
WHERE (cells ->> name) IS NULL AND name NOT LIKE '%offset_id'
UNION ALL
SELECT table_name, row_uuid, 'shipment_uuid', 'relationships', false, path
FROM untouched
WHERE (cells ->> 'shipment_uuid') IS NOT NULL AND (cells ->> 'shipment_uuid') NOT IN (
    SELECT shipment_uuid FROM cur_shipment UNION SELECT shipment_uuid FROM backlog
)
