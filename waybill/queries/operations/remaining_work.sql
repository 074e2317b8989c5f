-- with: jobs, job_rows
SELECT
    job_name, jobs.watermark, count(offset_id) AS n_remaining, min(offset_id) AS next_offset_id,
    max(offset_id) AS last_offset_id, min(meta_insert_tmst) AS waiting_since
FROM jobs LEFT JOIN (FROM job_rows WHERE is_waiting) USING (job_name)
GROUP BY ALL
