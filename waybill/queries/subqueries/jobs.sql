-- The four regular jobs, each with the layer that it reads, its watermark and its next run id.
SELECT
    regular.*,
    (
        SELECT coalesce(max(to_id_inclusive), 0) FROM run_history
        WHERE job_name = regular.job_name AND status = 'success'
    ) AS watermark,
    turn + (SELECT coalesce(max(run_id), 0) FROM run_history) AS run_id
FROM (
    VALUES
        ('cleanse_shipment_status_dev', 'raw', 'shipment_status', 1),
        ('cleanse_shipment_products_dev', 'raw', 'shipment_products', 2),
        ('curate_shipment_status_dev', 'cleansed', 'shipment_status', 1),
        ('curate_shipment_products_dev', 'cleansed', 'shipment_products', 2)
) AS regular(job_name, layer, event_type, turn)
