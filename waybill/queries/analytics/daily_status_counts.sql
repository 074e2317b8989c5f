SELECT
    timezone('UTC', shipment_status_tmst)::DATE AS status_date,
    coalesce(header.shipment_type, 'unknown') AS shipment_type,
    count(*) FILTER (shipment_status = 'start') AS n_started,
    count(*) FILTER (shipment_status = 'complete') AS n_completed,
    count(*) FILTER (shipment_status = 'cancel') AS n_cancelled,
    n_cancelled / nullif(n_completed + n_cancelled, 0) AS cancel_rate
FROM (SELECT DISTINCT * FROM cur_shipment_status)
LEFT JOIN (SELECT DISTINCT * FROM cur_shipment) AS header USING (shipment_uuid)
WHERE shipment_status_tmst IS NOT NULL AND shipment_status IN ('start', 'complete', 'cancel')
GROUP BY 1, 2
