-- with: raw_logs
SELECT rejected.*, max(offset_id) AS older_offset_id
FROM (
    SELECT
        event_type, event_id, count(*) AS n_rejections,
        min(meta_insert_tmst) AS first_rejected_at, max(meta_insert_tmst) AS last_rejected_at,
        last(meta_source_file_path ORDER BY meta_insert_tmst, quarantine_id) AS last_file_path
    FROM quarantine_log GROUP BY ALL
) AS rejected
LEFT JOIN raw_logs USING (event_type, event_id)
GROUP BY ALL
HAVING count(*) FILTER (meta_insert_tmst >= last_rejected_at) = 0
