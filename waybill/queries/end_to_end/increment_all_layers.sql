-- with: curated_entities, curated_rows
WITH written AS (FROM curated_entities WHERE run = 'increment'),
stored AS (
    SELECT DISTINCT
        string_split(table_name, '_')[-1] AS entity, row_uuid, shipment_uuid,
        coalesce(shipment_type, product_id, shipment_status) AS label, product_qty,
        meta_source_latest_file_path, meta_root_business_key
    FROM curated_rows
)
SELECT * EXCLUDE (run, was_allocated) FROM written
UNION ALL
SELECT * EXCLUDE (meta_root_business_key)
FROM stored ANTI JOIN written USING (entity, row_uuid)
WHERE entity != 'product' OR meta_root_business_key IS NULL
    OR meta_root_business_key NOT IN (SELECT row_uuid FROM written WHERE was_allocated)
