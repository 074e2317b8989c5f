-- with: messages
SELECT
    event_type, timezone('UTC', meta_insert_tmst)::DATE AS load_date, count(*) AS n_events,
    count(*) FILTER (seconds > 24 * 3600) AS n_late, count(*) FILTER (seconds < 0) AS n_early,
    count(*) FILTER (event_tmst < latest) AS n_out_of_order,
    floor(max(seconds))::BIGINT AS max_lag_seconds
FROM (
    SELECT
        *, (epoch_us(meta_insert_tmst) - epoch_us(event_tmst)) / 1e6 AS seconds,
        max(event_tmst) OVER (PARTITION BY event_type, business_id ORDER BY offset_id) AS latest
    FROM messages WHERE layer = 'raw'
)
GROUP BY ALL
