-- with: judged_files
SELECT
    event_type, to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_files, count(rules) AS n_rejected, count(*) FILTER (rules = 'parse') AS n_unparsable,
    count(rules) / count(*) AS reject_rate
FROM judged_files GROUP BY ALL
