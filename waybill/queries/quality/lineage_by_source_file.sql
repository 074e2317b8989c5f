-- with: curated_rows
SELECT
    file_path,
    count(*) FILTER (table_name = 'cur_shipment') AS n_shipments,
    count(*) FILTER (table_name = 'cur_shipment_product') AS n_products,
    count(*) FILTER (table_name = 'cur_shipment_status') AS n_statuses,
    count(*) FILTER (file_path = latest) AS n_latest
FROM (
    SELECT DISTINCT
        table_name, row_uuid, meta_source_latest_file_path AS latest,
        unnest(list_append(string_split(meta_source_file_path_lst, ','), latest)) AS file_path
    FROM curated_rows
)
WHERE file_path != ''
GROUP BY ALL
