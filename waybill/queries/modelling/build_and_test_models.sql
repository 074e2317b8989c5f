-- The columns that the model subqueries leave out are constants or copies of a key: never null.
-- with: staged_rows, model_headers, model_products, model_statuses, curated_columns
WITH built AS (
    SELECT if(is_status, 'stg_ss', 'stg_sp') AS model, json_object('raw_offset_id', offset_id) AS cells
    FROM staged_rows
    UNION ALL SELECT 'cur_shipment', to_json(model_headers) FROM model_headers
    UNION ALL SELECT 'cur_shipment_product', to_json(model_products) FROM model_products
    UNION ALL SELECT 'cur_shipment_status', to_json(model_statuses) FROM model_statuses
),
tests(model, column_name, test) AS (
    SELECT table_name, column_name, 'not_null' FROM curated_columns
    WHERE column_name NOT LIKE 'meta_latest%'
    UNION ALL
    VALUES
        ('stg_sp', 'raw_offset_id', 'not_null'), ('stg_sp', 'raw_offset_id', 'unique'),
        ('stg_ss', 'raw_offset_id', 'not_null'), ('stg_ss', 'raw_offset_id', 'unique'),
        ('cur_shipment', 'shipment_uuid', 'unique'),
        ('cur_shipment_product', 'shipment_product_uuid', 'unique'),
        ('cur_shipment_status', 'shipment_status_uuid', 'unique'),
        ('cur_shipment_product', 'shipment_uuid', 'relationships'),
        ('cur_shipment_status', 'shipment_uuid', 'relationships')
),
counted AS (
    SELECT
        tests.*, cells ->> column_name AS value, json_type(cells, column_name) = 'NULL' AS is_null,
        count(cells) AS n
    FROM tests LEFT JOIN built USING (model) GROUP BY ALL
)
SELECT
    model, column_name, test,
    sum(CASE
        WHEN test = 'not_null' AND is_null THEN n
        WHEN value IS NULL THEN 0
        WHEN test = 'unique' AND n > 1 THEN 1
        WHEN test = 'relationships' AND value NOT IN (SELECT shipment_uuid FROM model_headers) THEN n
        ELSE 0
    END)::BIGINT AS n_failures,
    sum(n)::BIGINT AS n_rows
FROM counted GROUP BY model, column_name, test
