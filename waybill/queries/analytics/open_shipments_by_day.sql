-- with: milestones
WITH spans AS (
    SELECT
        timezone('UTC', started_at)::DATE AS opened,
        CASE WHEN coalesce(completed_at, cancelled_at) IS NOT NULL
            THEN timezone('UTC', greatest(started_at, least(completed_at, cancelled_at)))::DATE
        END AS closed
    FROM milestones WHERE started_at IS NOT NULL
)
SELECT
    status_date,
    (SELECT count(*) FROM spans WHERE opened = status_date) AS n_opened,
    (SELECT count(*) FROM spans WHERE closed = status_date) AS n_closed,
    (SELECT count(*) FROM spans WHERE opened <= status_date AND (closed <= status_date) IS NOT TRUE)
        AS n_open
FROM (
    SELECT unnest(generate_series(min(opened), max(coalesce(closed, opened)), INTERVAL 1 DAY))::DATE
        AS status_date
    FROM spans
)
