-- with: cleansed_rows
WITH marks(model, event_type, mark) AS (
    SELECT 'cur_shipment', 'shipment_status', max(meta_latest_ss_offset_id) FROM cur_shipment
    UNION ALL
    SELECT 'cur_shipment', 'shipment_products', max(meta_latest_sp_offset_id) FROM cur_shipment
    UNION ALL
    SELECT 'cur_shipment_status', 'shipment_status', max(meta_raw_offset_id) FROM cur_shipment_status
    UNION ALL
    SELECT 'cur_shipment_product', 'shipment_products', max(meta_raw_offset_id)
    FROM cur_shipment_product
),
emptied AS (
    SELECT shipment_uuid
    FROM cleansed_rows ANTI JOIN cur_shipment_product ON meta_root_business_key = cleansed_rows.shipment_uuid
    WHERE NOT is_status GROUP BY shipment_uuid HAVING arg_max(len(elements), offset_id) = 0
)
SELECT
    model, marks.event_type, coalesce(mark, 0) AS high_water_mark,
    count(offset_id) AS n_remaining, max(offset_id) AS last_offset_id
FROM marks
LEFT JOIN (SELECT *, shipment_uuid IN (FROM emptied) AS is_emptied FROM cleansed_rows) AS cleansed
    ON cleansed.event_type = marks.event_type AND offset_id > coalesce(mark, 0)
    AND NOT (model = 'cur_shipment_product' AND is_emptied)
GROUP BY ALL
