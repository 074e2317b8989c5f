-- The stored product table after the cleansed backlog is curated as one batch.
-- with: cleansed_rows, message_lines
WITH stored AS (SELECT DISTINCT * FROM cur_shipment_product),
backlog AS (
    SELECT layer, shipment_uuid, max(offset_id) AS offset_id, flatten(list(paths)) AS files
    FROM cleansed_rows WHERE is_waiting AND NOT is_status GROUP BY layer, shipment_uuid
),
winners AS (
    FROM backlog JOIN message_lines USING (layer, shipment_uuid, offset_id)
    QUALIFY row_number() OVER (
        PARTITION BY shipment_product_uuid ORDER BY offset_id DESC, line_no DESC
    ) = 1
)
SELECT * EXCLUDE (meta_source_event_type_lst, meta_root_business_key, meta_raw_offset_id)
FROM stored
ANTI JOIN winners USING (shipment_product_uuid)
ANTI JOIN backlog ON backlog.shipment_uuid = meta_root_business_key
UNION ALL
SELECT
    shipment_product_uuid, winners.shipment_uuid, winners.product_id, winners.product_qty, path,
    list_concat(files, string_split(meta_source_file_path_lst, ','))
        .list_filter(lambda item: item != '').list_distinct().list_reverse_sort().array_to_string(','),
    event_tmst,
    coalesce(meta_insert_tmst, TIMESTAMPTZ '2026-11-01 00:00:00Z'), TIMESTAMPTZ '2026-11-01 00:00:00Z'
FROM winners LEFT JOIN stored USING (shipment_product_uuid)
