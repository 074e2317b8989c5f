-- with: instants
WITH places AS (
    SELECT *, '$."' || replace(source_mapping, '.', '"."') || '"' AS place
    FROM model_attributes
    WHERE source_mapping IS NOT NULL AND entity_name IN ('shipment', 'shipment_status')
),
found AS (
    SELECT
        event_id, attribute_key, mandatory, data_type = 'TIMESTAMPTZ' AS is_time,
        CASE WHEN json_type(payload_cln, place) = 'VARCHAR' THEN payload_cln ->> place END AS value_text
    FROM (SELECT *, unnest((SELECT list(places) FROM places), max_depth := 2) FROM cln_shipment_status)
)
SELECT
    event_id, attribute_key, value_text, if(is_time, instant, NULL) AS value_tmst,
    mandatory AND if(is_time, instant IS NULL, value_text IS NULL) AS is_missing
FROM found LEFT JOIN instants ON time_text = value_text
