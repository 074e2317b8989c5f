-- with: raw_logs
WITH reasons AS (
    SELECT
        event_type, timezone('UTC', meta_insert_tmst)::DATE AS load_date,
        split_part(error_message, chr(10), 1) AS reason,
        count(*) AS n_rejections, count(DISTINCT event_id) AS n_events
    FROM quarantine_log GROUP BY ALL
),
accepted AS (
    SELECT event_type, timezone('UTC', meta_insert_tmst)::DATE AS load_date, count(*) AS n
    FROM raw_logs GROUP BY ALL
)
SELECT
    reasons.*, coalesce(n, 0) AS n_accepted,
    n_rejections / (n_accepted + sum(n_rejections) OVER (PARTITION BY event_type, load_date))
        AS reject_share
FROM reasons LEFT JOIN accepted USING (event_type, load_date)
