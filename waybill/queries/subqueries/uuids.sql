-- The version-5 UUID of every text that a key is made of.
-- with: messages
SELECT key_text, concat_ws(
    '-', digest[1:8], digest[9:12], '5' || digest[14:16],
    lower(hex(8 + ('0x' || digest[17])::INT % 4)) || digest[18:20], digest[21:32]
) AS uuid
FROM (
    SELECT key_text, sha1(unhex('a9a4bcdf4a6e5fec827766d655aae78a') || encode(key_text)) AS digest
    FROM (
        SELECT business_id AS key_text FROM messages
        UNION SELECT business_id || status FROM messages
        UNION SELECT business_id || (unnest(elements) ->> '$.product_id') FROM messages
    )
)
