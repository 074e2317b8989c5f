-- with: message_lines
SELECT
    shipment_product_uuid, business_id || product_id AS key_text, count(*) AS n_lines,
    count(DISTINCT (business_id, product_id)) AS n_pairs, count(later_line) AS n_repeated_lines
FROM (
    SELECT *, lead(line_no) OVER (PARTITION BY offset_id, shipment_product_uuid ORDER BY line_no)
        AS later_line
    FROM message_lines WHERE layer = 'raw'
)
GROUP BY ALL HAVING n_pairs > 1 OR n_repeated_lines > 0
