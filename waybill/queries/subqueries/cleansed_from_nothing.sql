-- What cleansing all messages of a layer into empty tables gives.
-- with: keyed_messages
SELECT
    layer, event_type, event_id, max(offset_id) AS raw_offset_id,
    arg_max(event_name, offset_id) AS event_name, arg_max(event_tmst, offset_id) AS event_tmst,
    arg_max(shipment_uuid, offset_id) AS shipment_uuid,
    arg_max(path, offset_id) AS meta_source_file_path,
    string_agg(offset_id::VARCHAR, ',' ORDER BY offset_id DESC) AS raw_offset_id_lst,
    string_agg(DISTINCT path, ',' ORDER BY path DESC) AS meta_source_file_path_lst
FROM keyed_messages
GROUP BY layer, event_type, event_id
