-- with: cleansed_rows
WITH stored AS (SELECT DISTINCT * FROM cur_shipment),
backlog AS (
    SELECT
        shipment_uuid, last(cleansed_rows ORDER BY NOT is_status, offset_id) AS winner,
        list(event_type) AS streams, flatten(list(paths)) AS files
    FROM cleansed_rows WHERE is_waiting GROUP BY shipment_uuid
)
SELECT * EXCLUDE (meta_root_business_key, meta_latest_sp_offset_id, meta_latest_ss_offset_id)
FROM stored ANTI JOIN backlog USING (shipment_uuid)
UNION ALL
SELECT
    shipment_uuid, winner.business_id, winner.technical_id, winner.shipment_type, winner.path,
    list_concat(streams, string_split(meta_source_event_type_lst, ','))
        .list_filter(lambda item: item != '').list_distinct().list_reverse_sort().array_to_string(','),
    list_concat(files, string_split(meta_source_file_path_lst, ','))
        .list_filter(lambda item: item != '').list_distinct().list_reverse_sort().array_to_string(','),
    winner.event_tmst,
    coalesce(meta_insert_tmst, TIMESTAMPTZ '2026-11-01 00:00:00Z'), TIMESTAMPTZ '2026-11-01 00:00:00Z'
FROM backlog LEFT JOIN stored USING (shipment_uuid)
