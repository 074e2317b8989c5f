WITH batches AS (
    SELECT
        *, row_number() OVER by_time AS place, lead(finished_at) OVER by_time AS next_finished_at,
        count(*) FILTER (status = 'success') OVER by_time AS successes_so_far
    FROM run_history
    WINDOW by_time AS (PARTITION BY job_name ORDER BY started_at, history_id)
)
SELECT
    first(history_id ORDER BY place) AS first_history_id, job_name, count(*) AS n_failures,
    first(finished_at ORDER BY place) AS failed_at, last(error_message ORDER BY place) AS last_error,
    last(next_finished_at ORDER BY place) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6 AS recovery_seconds
FROM batches WHERE status = 'failed' GROUP BY job_name, successes_so_far
