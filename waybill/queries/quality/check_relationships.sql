-- with: curated_rows
SELECT table_name, row_uuid, shipment_uuid, count(*) AS n_rows
FROM curated_rows ANTI JOIN cur_shipment USING (shipment_uuid)
WHERE shipment_uuid IS NOT NULL
GROUP BY ALL
