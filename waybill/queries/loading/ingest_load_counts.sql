-- with: judged_files
SELECT
    event_type, dt, count(*) AS n_files,
    count(*) FILTER (is_valid IS NULL) AS n_ignored,
    count(*) FILTER (was_loaded) AS n_skipped,
    count(*) FILTER (is_valid AND NOT was_loaded) AS n_raw,
    count(*) FILTER (NOT is_valid AND NOT was_loaded) AS n_quarantined
FROM landing_files LEFT JOIN judged_files USING (file_path, event_type, dt)
GROUP BY ALL
