-- with: cleansed_from_nothing
SELECT
    event_type, event_id, raw_offset_id, event_tmst, event_name, shipment_uuid,
    meta_source_file_path, raw_offset_id_lst, meta_source_file_path_lst
FROM cleansed_from_nothing WHERE layer = 'raw'
