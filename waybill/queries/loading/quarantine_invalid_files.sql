-- with: judged_files, faults
WITH worded AS (
    SELECT text_id AS file_path, concat_ws(
        '.', 'event_data.products[' || line_no || ']', nullif(field, 'line')
    ) || ' breaks the rule ' || rule AS message
    FROM faults
)
SELECT
    file_path AS meta_source_file_path, event_type, event_id, event_name, event_tmst,
    content AS payload, rules, string_agg(message, chr(10) ORDER BY message) AS error_message
FROM judged_files JOIN worded USING (file_path)
WHERE NOT was_loaded
GROUP BY ALL
