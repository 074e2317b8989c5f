-- The valid messages of each layer in one shape. The layer 'landing' is numbered as a load into
-- empty tables would; 'appended' as a load into the stored ones.
-- with: raw_logs, judged_files, appended_rows, instants
WITH layers AS (
    SELECT 'raw' AS layer, * FROM raw_logs
    UNION ALL BY NAME
    SELECT 'appended' AS layer, * FROM appended_rows
    UNION ALL BY NAME
    SELECT 'cleansed' AS layer, *, raw_offset_id AS offset_id, payload_cln AS payload
    FROM (FROM cln_shipment_status UNION ALL BY NAME FROM cln_shipment_products)
    UNION ALL BY NAME
    SELECT
        'landing' AS layer, event_type, event_id, event_name, event_tmst, arrived_at,
        content AS payload, file_path AS meta_source_file_path,
        row_number() OVER (PARTITION BY event_type ORDER BY file_path) AS offset_id
    FROM judged_files WHERE is_valid
)
SELECT
    layers.*, meta_source_file_path AS path, event_type = 'shipment_status' AS is_status,
    payload ->> '$.event_data.shipment_business_id' AS business_id,
    payload ->> '$.event_data.shipment_id' AS technical_id,
    payload ->> '$.event_data.shipment_type' AS shipment_type,
    CASE WHEN is_status THEN payload ->> '$.event_data.status' END AS status,
    instant AS status_tmst,
    CASE WHEN NOT is_status THEN json_extract(payload, '$.event_data.products[*]') END AS elements,
    list_filter(string_split(meta_source_file_path_lst, ','), lambda item: item != '') AS paths
FROM layers LEFT JOIN instants ON time_text = (payload ->> '$.event_data.status_timestamp')
