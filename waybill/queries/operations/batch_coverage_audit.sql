-- with: job_rows
SELECT
    job_name, timezone('UTC', meta_insert_tmst)::DATE AS load_date,
    CASE WHEN n_batches > 1 THEN 'repeated' WHEN n_batches = 1 THEN 'once'
        WHEN is_waiting THEN 'waiting' ELSE 'missed' END AS coverage,
    count(*) AS n_rows, min(offset_id) AS first_offset_id, max(offset_id) AS last_offset_id
FROM (
    SELECT job_name, meta_insert_tmst, offset_id, is_waiting, (
        SELECT count(*) FROM run_history AS batch
        WHERE batch.job_name = job_rows.job_name AND batch.status = 'success'
            AND offset_id > from_id_exclusive AND offset_id <= to_id_inclusive
    ) AS n_batches
    FROM job_rows
)
GROUP BY ALL
