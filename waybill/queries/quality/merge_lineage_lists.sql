-- with: curated_rows
SELECT
    meta_root_business_key, n_rows,
    nullif(array_to_string(streams, ','), '') AS meta_source_event_type_lst,
    nullif(array_to_string(files, ','), '') AS meta_source_file_path_lst,
    coalesce(len(files), 0) AS n_paths, meta_source_tmst
FROM (
    SELECT
        meta_root_business_key, count(*) AS n_rows, max(meta_source_tmst) AS meta_source_tmst,
        string_split(string_agg(meta_source_event_type_lst, ','), ',')
            .list_filter(lambda item: item != '').list_distinct().list_sort() AS streams,
        string_split(string_agg(meta_source_file_path_lst, ','), ',')
            .list_filter(lambda item: item != '').list_distinct().list_sort() AS files
    FROM (SELECT DISTINCT * FROM curated_rows)
    WHERE meta_root_business_key IS NOT NULL
    GROUP BY meta_root_business_key
)
