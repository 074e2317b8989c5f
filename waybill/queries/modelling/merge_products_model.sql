-- with: model_products, cleansed_rows
WITH stored AS (SELECT DISTINCT * FROM cur_shipment_product),
new AS (
    FROM model_products
    WHERE meta_raw_offset_id > (SELECT coalesce(max(meta_raw_offset_id), 0) FROM stored)
)
SELECT
    new.*, coalesce(meta_insert_tmst, TIMESTAMPTZ '2026-11-01 00:00:00Z') AS meta_insert_tmst,
    TIMESTAMPTZ '2026-11-01 00:00:00Z' AS meta_update_tmst
FROM new LEFT JOIN stored USING (shipment_product_uuid)
UNION ALL BY NAME
SELECT * EXCLUDE (meta_source_event_type_lst, meta_root_business_key)
FROM stored ANTI JOIN new USING (shipment_product_uuid)
WHERE shipment_product_uuid IN (SELECT shipment_product_uuid FROM model_products)
    OR meta_root_business_key IS NULL
    OR meta_root_business_key NOT IN (SELECT shipment_uuid FROM cleansed_rows WHERE NOT is_status)
