SELECT
    job_name, coalesce(max(to_id_inclusive) FILTER (status = 'success'), 0) AS watermark,
    count(*) FILTER (status = 'success') AS n_successes,
    count(*) FILTER (status = 'failed') AS n_failures,
    max(run_id) AS last_run_id, last(status ORDER BY finished_at, history_id) AS last_status,
    max(max(run_id)) OVER () + 1 AS next_run_id
FROM run_history GROUP BY job_name
