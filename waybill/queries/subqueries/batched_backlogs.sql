-- with: job_rows
SELECT *, (row_number() OVER (PARTITION BY job_name ORDER BY offset_id) + 199) // 200 AS batch_id
FROM job_rows WHERE is_waiting
