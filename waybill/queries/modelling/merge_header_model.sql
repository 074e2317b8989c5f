-- with: cleansed_rows
WITH stored AS (
    SELECT DISTINCT * EXCLUDE (meta_root_business_key, meta_update_tmst) FROM cur_shipment
),
new AS (
    SELECT
        shipment_uuid, business_id AS shipment_business_id, technical_id AS shipment_technical_id,
        shipment_type, path AS meta_source_latest_file_path, event_type AS meta_source_event_type_lst,
        meta_source_file_path_lst, event_tmst AS meta_source_tmst,
        if(is_status, NULL, offset_id) AS meta_latest_sp_offset_id,
        if(is_status, offset_id, NULL) AS meta_latest_ss_offset_id,
        offset_id < max(offset_id) OVER (
            PARTITION BY shipment_uuid, is_status, if(is_status, event_name, '')
        ) AS is_superseded
    FROM cleansed_rows
    WHERE offset_id > if(
        is_status,
        (SELECT coalesce(max(meta_latest_ss_offset_id), 0) FROM cur_shipment),
        (SELECT coalesce(max(meta_latest_sp_offset_id), 0) FROM cur_shipment)
    )
),
touched AS (FROM new UNION ALL BY NAME FROM stored SEMI JOIN new USING (shipment_uuid)),
merged AS (
    SELECT
        shipment_uuid,
        first(touched ORDER BY
            meta_source_tmst DESC NULLS LAST, meta_latest_ss_offset_id NULLS LAST,
            meta_insert_tmst NULLS FIRST
        ) FILTER (is_superseded IS NOT TRUE) AS winner,
        string_split(string_agg(meta_source_event_type_lst, ','), ',') AS streams,
        string_split(string_agg(meta_source_file_path_lst, ','), ',') AS files,
        max(meta_latest_sp_offset_id) AS products_offset,
        max(meta_latest_ss_offset_id) AS status_offset,
        coalesce(max(meta_insert_tmst), TIMESTAMPTZ '2026-11-01 00:00:00Z') AS inserted_at
    FROM touched GROUP BY shipment_uuid
)
SELECT * EXCLUDE (meta_insert_tmst), meta_insert_tmst FROM stored ANTI JOIN new USING (shipment_uuid)
UNION ALL
SELECT
    shipment_uuid, winner.shipment_business_id, winner.shipment_technical_id, winner.shipment_type,
    winner.meta_source_latest_file_path,
    list_filter(streams, lambda item: item != '').list_distinct().list_sort().array_to_string(','),
    list_filter(files, lambda item: item != '').list_distinct().list_sort().array_to_string(','),
    winner.meta_source_tmst, products_offset, status_offset, inserted_at
FROM merged
