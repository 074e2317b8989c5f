-- with: curated_columns, curated_values
WITH stored AS (
    SELECT
        table_name[5:] AS entity_name, column_name AS attribute_name,
        replace(column_type, ' WITH TIME ZONE', 'TZ') AS stored_type,
        coalesce(sum(n_rows) FILTER (value IS NULL), 0)::BIGINT AS n_missing,
        count(value) FILTER (n_rows > 1) AS n_shared,
        coalesce(sum(n_rows) FILTER (
            value IS NOT NULL AND value NOT IN (SELECT shipment_uuid FROM cur_shipment)
        ), 0)::BIGINT AS n_strays
    FROM curated_columns LEFT JOIN curated_values USING (table_name, column_name)
    GROUP BY table_name, column_name, column_type
)
SELECT
    entity_name, attribute_name,
    CASE WHEN stored_type IS NULL THEN 'missing_column' WHEN data_type IS NULL THEN 'extra_column'
        WHEN stored_type = data_type THEN 'ok' ELSE 'wrong_type' END AS finding,
    if(mandatory, n_missing, NULL) AS n_nulls,
    if(key_type IN ('PRIMARY', 'NATURAL'), n_shared, NULL) AS n_repeated,
    if(key_type = 'FOREIGN', n_strays, NULL) AS n_orphans
FROM stored FULL JOIN model_attributes USING (entity_name, attribute_name)
WHERE entity_name IN ('shipment', 'shipment_product', 'shipment_status')
