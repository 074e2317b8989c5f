-- with: milestones
SELECT DISTINCT
    shipment_uuid, shipment_business_id, shipment_type, started_at, completed_at, cancelled_at,
    CASE WHEN coalesce(started_at, completed_at, cancelled_at) IS NOT NULL THEN
        ['cancel', 'complete', 'start'][list_position(
            [cancelled_at, completed_at, started_at], greatest(started_at, completed_at, cancelled_at)
        )]
    END AS current_status,
    coalesce(n_rows, 0) AS n_products, coalesce(quantity, 0)::BIGINT AS total_qty
FROM cur_shipment
LEFT JOIN milestones USING (shipment_uuid)
LEFT JOIN (
    SELECT shipment_uuid, count(*) AS n_rows, sum(product_qty) AS quantity
    FROM (SELECT DISTINCT * FROM cur_shipment_product) GROUP BY ALL
) USING (shipment_uuid)
