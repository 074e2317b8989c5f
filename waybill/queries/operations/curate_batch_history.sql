-- with: jobs, batched_backlogs
WITH marked AS (
    SELECT *, CASE
        WHEN is_status THEN [shipment_status_uuid]
        WHEN offset_id = max(offset_id) OVER (PARTITION BY job_name, batch_id, shipment_uuid)
            THEN payload ->> '$.event_data.products[*].shipment_product_uuid'
        ELSE [] END AS detail_keys
    FROM batched_backlogs
),
batches AS (
    SELECT
        job_name, batch_id, max(offset_id) AS last_offset, count(*) AS n_rows,
        count(DISTINCT (shipment_uuid, if(is_status, event_name, ''))) AS n_read,
        count(DISTINCT shipment_uuid) + len(list_distinct(flatten(list(detail_keys)))) AS n_written
    FROM marked GROUP BY ALL
)
SELECT
    job_name, coalesce(batch_id, 1) AS batch_id, run_id, watermark AS starting_from_id_exclusive,
    lag(last_offset, 1, watermark) OVER in_order AS from_id_exclusive,
    coalesce(last_offset, watermark) AS to_id_inclusive,
    coalesce(n_read, 0) AS rows_read, coalesce(n_written, 0) AS rows_written,
    coalesce(sum(n_rows) OVER (PARTITION BY job_name) - sum(n_rows) OVER in_order, 0)::BIGINT
        AS n_remaining
FROM jobs LEFT JOIN batches USING (job_name)
WHERE layer = 'cleansed'
WINDOW in_order AS (PARTITION BY job_name ORDER BY batch_id)
