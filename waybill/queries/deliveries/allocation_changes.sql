-- with: messages, message_lines
WITH new AS (
    SELECT offset_id, product_id, business_id, arg_max(product_qty, line_no) AS new_qty
    FROM message_lines WHERE layer = 'raw' AND product_qty IS NOT NULL GROUP BY ALL
),
old AS (
    SELECT next_offset AS offset_id, product_id, business_id, new_qty AS old_qty
    FROM new JOIN (
        SELECT offset_id, lead(offset_id) OVER (PARTITION BY business_id ORDER BY offset_id) AS next_offset
        FROM messages WHERE layer = 'raw' AND NOT is_status
    ) USING (offset_id)
    WHERE next_offset IS NOT NULL
)
SELECT
    offset_id, product_id, business_id AS shipment_business_id,
    CASE WHEN old_qty IS NULL THEN 'added' WHEN new_qty IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    old_qty, new_qty
FROM new FULL JOIN old USING (offset_id, product_id, business_id)
WHERE old_qty IS DISTINCT FROM new_qty
