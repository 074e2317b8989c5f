-- with: job_rows
SELECT
    job_name, offset_id,
    (row_number() OVER (PARTITION BY job_name ORDER BY offset_id))::INT AS batch_rank,
    event_id, event_tmst, meta_source_file_path
FROM job_rows WHERE is_waiting QUALIFY batch_rank <= 200
