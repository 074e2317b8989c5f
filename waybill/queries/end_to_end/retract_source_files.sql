-- with: curated_entities
SELECT entity, row_uuid, change_type, unnest(coalesce(new, old))
FROM (
    SELECT
        entity, row_uuid,
        any_value(state) FILTER (run = 'rebuild') AS old,
        any_value(state) FILTER (run = 'without_day') AS new,
        CASE WHEN new IS NULL THEN 'removed' WHEN old IS NULL THEN 'restored'
            WHEN old IS DISTINCT FROM new THEN 'changed' ELSE 'kept' END AS change_type
    FROM (
        SELECT *, struct_pack(shipment_uuid, label, product_qty, meta_source_latest_file_path) AS state
        FROM curated_entities WHERE run IN ('rebuild', 'without_day')
    )
    GROUP BY entity, row_uuid
)
