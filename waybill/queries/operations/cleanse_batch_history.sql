-- with: jobs, batched_backlogs
WITH batches AS (
    SELECT
        job_name, batch_id, max(offset_id) AS to_id_inclusive,
        count(*) AS rows_read, count(DISTINCT event_id) AS rows_written
    FROM batched_backlogs GROUP BY ALL
    UNION ALL
    SELECT job_name, coalesce(max(batch_id), 0) + 1, coalesce(max(offset_id), jobs.watermark), 0, 0
    FROM jobs LEFT JOIN batched_backlogs USING (job_name) GROUP BY job_name, jobs.watermark
)
SELECT
    job_name, batch_id, run_id, watermark AS starting_from_id_exclusive,
    lag(to_id_inclusive, 1, watermark) OVER (PARTITION BY job_name ORDER BY batch_id)
        AS from_id_exclusive,
    to_id_inclusive, rows_read, rows_written
FROM batches JOIN jobs USING (job_name) WHERE layer = 'raw'
