-- with: job_rows, cleansed_rows
WITH passed AS (FROM job_rows WHERE NOT is_waiting)
SELECT
    passed.job_name, passed.offset_id, event_id, passed.meta_source_file_path,
    if(target.layer IS NULL, 'no_target', 'not_in_lineage') AS reason
FROM passed LEFT JOIN cleansed_rows AS target USING (event_type, event_id)
WHERE passed.layer = 'raw'
    AND list_contains(string_split(target.raw_offset_id_lst, ','), passed.offset_id::VARCHAR) IS NOT TRUE
UNION ALL
SELECT DISTINCT
    job_name, offset_id, event_id, path,
    if(target.meta_insert_tmst IS NULL, 'no_target', 'not_in_lineage')
FROM passed LEFT JOIN cur_shipment AS target USING (shipment_uuid)
WHERE layer = 'cleansed'
    AND list_contains(string_split(target.meta_source_file_path_lst, ','), path) IS NOT TRUE
