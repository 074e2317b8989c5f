-- with: unchecked_texts, faults, raw_logs, last_offsets
WITH offered AS (
    SELECT event_type, meta_source_file_path, 'quarantine' AS origin, max(quarantine_id) AS turn,
        max(quarantine_id)::VARCHAR AS text_id
    FROM quarantine_log GROUP BY event_type, meta_source_file_path
    UNION ALL
    SELECT event_type, file_path, 'pending', NULL, file_path
    FROM landing_files ANTI JOIN quarantine_log ON meta_source_file_path = file_path
),
still_faulty AS (
    SELECT text_id FROM faults JOIN unchecked_texts USING (text_id)
    WHERE rule != 'enum'
        OR (doc ->> ('$.' || field)) != if(field = 'event_data.status', 'delivered', 'express')
),
judged AS (
    SELECT
        offered.*,
        text_id NOT IN (SELECT text_id FROM faults) AS was_valid,
        text_id NOT IN (FROM still_faulty)
        AND len([name FOR name IN json_keys(doc) IF contains(name, '.')]) = 0
        AND NOT (
            json_exists(doc, '$.event_data.carrier_code')
            AND (doc ->> '$.event_data.shipment_type') = 'return'
        )
        AND (
            offered.event_type = 'shipment_status'
            OR len([n FOR n IN json_extract_string(doc, '$.event_data.products[*].product_quantity')
                    IF try_cast(n AS DOUBLE) > 0]) >= 1
            AND len([id FOR id IN json_extract_string(doc, '$.event_data.products[*].product_id')
                     IF id = 'p_packaging']) <= 1
        ) AS passes
    FROM offered
    ANTI JOIN raw_logs USING (event_type, meta_source_file_path)
    JOIN unchecked_texts USING (text_id)
)
SELECT
    event_type, meta_source_file_path, origin, if(passes, 'raw', 'quarantine') AS destination, was_valid,
    CASE WHEN passes THEN last_offset + row_number() OVER (
        PARTITION BY event_type, passes ORDER BY turn NULLS LAST, meta_source_file_path
    ) END AS offset_id
FROM judged JOIN last_offsets USING (event_type)
