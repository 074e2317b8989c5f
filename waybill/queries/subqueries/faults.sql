-- Every breach of the event formats; line_no is null outside product lines.
-- with: unchecked_texts, instants
WITH members(stream, parent, name, wanted_type, allowed) AS (
    VALUES
        ('%', '$', 'event_id', 'VARCHAR', NULL),
        ('%', '$', 'event_name', 'VARCHAR', NULL),
        ('%', '$', 'event_timestamp', 'VARCHAR', NULL),
        ('%', '$', 'event_data', 'OBJECT', NULL),
        ('%', '$.event_data', 'shipment_id', 'VARCHAR', NULL),
        ('%', '$.event_data', 'shipment_business_id', 'VARCHAR', NULL),
        ('%', '$.event_data', 'shipment_type', 'VARCHAR', ['ecommerce', 'wholesale', 'return']),
        ('%status', '$.event_data', 'status', 'VARCHAR', ['start', 'complete', 'cancel']),
        ('%status', '$.event_data', 'status_timestamp', 'VARCHAR', NULL),
        ('%products', '$.event_data', 'products', 'ARRAY', NULL)
),
found AS (
    SELECT
        text_id, members.*, parent || '.' || name AS place,
        json_type(doc, place) AS found_type, doc ->> place AS time_text
    FROM unchecked_texts
    JOIN members ON event_type LIKE stream AND json_type(doc, parent) = 'OBJECT'
),
lines AS (
    SELECT text_id, unnest(elements) AS line, generate_subscripts(elements, 1) AS line_no
    FROM (SELECT *, json_extract(doc, '$.event_data.products[*]') AS elements FROM unchecked_texts)
    WHERE event_type = 'shipment_products'
)
SELECT * FROM (
    SELECT text_id, NULL::INT AS line_no, '$' AS field,
        CASE WHEN doc IS NULL THEN 'parse' WHEN json_type(doc) != 'OBJECT' THEN 'type' END AS rule
    FROM unchecked_texts
    UNION ALL
    SELECT text_id, NULL, place[3:], CASE
        WHEN found_type IS NULL THEN 'required'
        WHEN found_type != wanted_type THEN 'type'
        WHEN NOT list_contains(allowed, time_text) THEN 'enum'
        WHEN name LIKE '%timestamp' AND instant IS NULL THEN 'timestamp' END
    FROM found LEFT JOIN instants USING (time_text)
    UNION ALL
    SELECT text_id, line_no, 'line', 'type' FROM lines WHERE json_type(line) != 'OBJECT'
    UNION ALL
    SELECT text_id, line_no, 'product_id', CASE
        WHEN json_type(line, '$.product_id') IS NULL THEN 'required'
        WHEN json_type(line, '$.product_id') != 'VARCHAR' THEN 'type' END
    FROM lines WHERE json_type(line) = 'OBJECT'
    UNION ALL
    SELECT text_id, line_no, 'product_quantity', CASE
        WHEN json_type(line, '$.product_quantity') IS NULL THEN 'required'
        WHEN json_type(line, '$.product_quantity') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type'
        WHEN amount != floor(amount) OR amount NOT BETWEEN -2147483648 AND 2147483647 THEN 'type' END
    FROM (SELECT *, try_cast(line ->> '$.product_quantity' AS DOUBLE) AS amount FROM lines)
    WHERE json_type(line) = 'OBJECT'
)
WHERE rule IS NOT NULL
