SELECT
    shipment_type, product_id,
    (row_number() OVER (PARTITION BY shipment_type ORDER BY sum(product_qty) DESC, product_id))::INT
        AS product_rank,
    sum(product_qty)::BIGINT AS total_qty, count(DISTINCT shipment_uuid) AS n_shipments,
    sum(product_qty) / sum(sum(product_qty)) OVER (PARTITION BY shipment_type) AS qty_share
FROM (SELECT DISTINCT * FROM cur_shipment_product)
JOIN (SELECT DISTINCT * FROM cur_shipment) USING (shipment_uuid)
ANTI JOIN (FROM cur_shipment_status WHERE shipment_status = 'cancel') USING (shipment_uuid)
WHERE product_id IS NOT NULL AND product_qty > 0 AND shipment_type IS NOT NULL
GROUP BY shipment_type, product_id
QUALIFY product_rank <= 20
