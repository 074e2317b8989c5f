-- Every readable time text in any message, with its instant.
-- with: unchecked_texts
SELECT DISTINCT time_text, try_cast(time_text AS TIMESTAMPTZ) AS instant
FROM (
    SELECT unnest([doc ->> '$.event_timestamp', doc ->> '$.event_data.status_timestamp']) AS time_text
    FROM (
        SELECT doc FROM unchecked_texts
        UNION ALL SELECT payload::JSON FROM raw_shipment_status
        UNION ALL SELECT payload_cln::JSON FROM cln_shipment_status
    )
)
WHERE regexp_full_match(
    time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
)
