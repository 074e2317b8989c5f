-- The pending files of the two streams, with their broken rules and what header they have.
-- with: unchecked_texts, faults, instants
SELECT
    landing_files.*, rules, rules IS NULL AS is_valid, instant AS event_tmst,
    CASE WHEN json_type(doc, '$.event_id') = 'VARCHAR' THEN doc ->> '$.event_id' END AS event_id,
    CASE WHEN json_type(doc, '$.event_name') = 'VARCHAR' THEN doc ->> '$.event_name' END AS event_name,
    file_path IN (SELECT meta_source_file_path FROM quarantine_log)
        OR (landing_files.event_type, file_path) IN (
            SELECT (event_type, meta_source_file_path) FROM raw_shipment_status
            UNION ALL SELECT (event_type, meta_source_file_path) FROM raw_shipment_products
        ) AS was_loaded
FROM landing_files
JOIN unchecked_texts ON text_id = file_path
LEFT JOIN (
    SELECT text_id, string_agg(DISTINCT rule, ',' ORDER BY rule) AS rules FROM faults GROUP BY ALL
) USING (text_id)
LEFT JOIN instants ON time_text = (doc ->> '$.event_timestamp')
