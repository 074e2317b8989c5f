-- with: milestones
SELECT
    date_trunc('week', timezone('UTC', completed_at))::DATE AS week_start,
    coalesce(shipment_type, 'unknown') AS shipment_type,
    count(*) AS n_shipments, avg(transit) AS mean_hours, quantile_cont(transit, 0.5) AS median_hours,
    quantile_cont(transit, 0.95) AS p95_hours, max(transit) AS max_hours
FROM (SELECT *, (epoch_us(completed_at) - epoch_us(started_at)) / 3.6e9 AS transit FROM milestones)
JOIN (SELECT DISTINCT * FROM cur_shipment) USING (shipment_uuid)
WHERE transit >= 0
GROUP BY 1, 2
