-- with: milestones
FROM (
    SELECT DISTINCT
        shipment_uuid,
        unnest([
            if(completed_at IS NOT NULL AND started_at IS NULL, 'complete_without_start', NULL),
            if(completed_at < started_at, 'complete_before_start', NULL),
            if(completed_at IS NOT NULL AND cancelled_at IS NOT NULL, 'complete_and_cancel', NULL),
            if(started_at IS NOT NULL AND shipment_product_uuid IS NULL, 'started_without_products', NULL),
            if(
                coalesce(completed_at, cancelled_at) IS NULL AND started_at + INTERVAL 336 HOUR
                    < (SELECT max(meta_update_tmst) FROM cur_shipment_status),
                'overdue', NULL
            )
        ]) AS anomaly,
        shipment_business_id
    FROM cur_shipment
    JOIN milestones USING (shipment_uuid)
    LEFT JOIN cur_shipment_product USING (shipment_uuid)
)
WHERE anomaly IS NOT NULL
