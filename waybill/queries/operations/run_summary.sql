SELECT *, CASE WHEN finished_at > started_at
    THEN rows_read * 1e6 / (epoch_us(finished_at) - epoch_us(started_at)) END AS rows_per_second
FROM (
    SELECT
        run_id, job_name, count(*) AS n_batches, min(status) AS outcome,
        min(started_at) AS started_at, max(finished_at) AS finished_at,
        min(starting_from_id_exclusive) AS from_id_exclusive,
        max(to_id_inclusive) FILTER (status = 'success') AS to_id_inclusive,
        coalesce(sum(rows_read) FILTER (status = 'success'), 0)::BIGINT AS rows_read,
        coalesce(sum(rows_written) FILTER (status = 'success'), 0)::BIGINT AS rows_written
    FROM run_history GROUP BY ALL
)
