-- with: model_statuses
WITH stored AS (SELECT DISTINCT * FROM cur_shipment_status),
new AS (
    FROM model_statuses
    WHERE meta_raw_offset_id > (SELECT coalesce(max(meta_raw_offset_id), 0) FROM stored)
)
SELECT
    new.*, coalesce(meta_insert_tmst, TIMESTAMPTZ '2026-11-01 00:00:00Z') AS meta_insert_tmst,
    TIMESTAMPTZ '2026-11-01 00:00:00Z' AS meta_update_tmst
FROM new LEFT JOIN stored USING (shipment_status_uuid)
UNION ALL BY NAME
SELECT * EXCLUDE (meta_source_event_type_lst, meta_root_business_key)
FROM stored ANTI JOIN new USING (shipment_status_uuid)
