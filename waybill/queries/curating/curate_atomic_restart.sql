-- with: cleansed_rows, jobs, products_after_backlog
WITH backlog AS (FROM cleansed_rows WHERE is_waiting AND NOT is_status),
job AS (
    SELECT watermark, 1 + (
        SELECT count(*) FROM run_history WHERE job_name = jobs.job_name AND status = 'failed'
    ) AS n_failed
    FROM jobs WHERE job_name = 'curate_shipment_products_dev'
)
SELECT
    1 AS attempt,
    (SELECT count(DISTINCT shipment_uuid) FROM cur_shipment) AS n_shipments,
    (SELECT count(DISTINCT shipment_product_uuid) FROM cur_shipment_product) AS n_products,
    (SELECT coalesce(sum(product_qty), 0)::BIGINT FROM (SELECT DISTINCT * FROM cur_shipment_product))
        AS total_qty,
    watermark, (SELECT count(*) FROM backlog) AS n_remaining, n_failed
FROM job
UNION ALL
SELECT
    unnest([2, 3]),
    (SELECT count(*) FROM (SELECT shipment_uuid FROM cur_shipment UNION SELECT shipment_uuid FROM backlog)),
    (SELECT count(*) FROM products_after_backlog),
    (SELECT coalesce(sum(product_qty), 0)::BIGINT FROM products_after_backlog),
    coalesce((SELECT max(offset_id) FROM backlog), watermark), 0, n_failed
FROM job
