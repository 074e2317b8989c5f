-- with: cleansed_rows
FROM (
    SELECT shipment_uuid, unnest(string_split(meta_source_file_path_lst, ',')) AS file_path
    FROM cur_shipment
    UNION
    SELECT shipment_uuid, unnest(paths) FROM cleansed_rows WHERE is_waiting
)
WHERE file_path != ''
