-- with: cleansed_rows
WITH stored AS (SELECT DISTINCT * FROM cur_shipment_status),
backlog AS (
    SELECT
        shipment_status_uuid, last(cleansed_rows ORDER BY offset_id) AS winner,
        flatten(list(paths)) AS files
    FROM cleansed_rows WHERE is_waiting AND is_status GROUP BY shipment_status_uuid
)
SELECT * EXCLUDE (meta_source_event_type_lst, meta_root_business_key, meta_raw_offset_id)
FROM stored ANTI JOIN backlog USING (shipment_status_uuid)
UNION ALL
SELECT
    shipment_status_uuid, winner.shipment_uuid, winner.status, winner.status_tmst, winner.path,
    list_concat(files, string_split(meta_source_file_path_lst, ','))
        .list_filter(lambda item: item != '').list_distinct().list_reverse_sort().array_to_string(','),
    winner.event_tmst,
    coalesce(meta_insert_tmst, TIMESTAMPTZ '2026-11-01 00:00:00Z'), TIMESTAMPTZ '2026-11-01 00:00:00Z'
FROM backlog LEFT JOIN stored USING (shipment_status_uuid)
