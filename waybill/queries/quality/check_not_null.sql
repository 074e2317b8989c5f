-- with: curated_columns, curated_values
SELECT
    table_name, column_name, coalesce(sum(counted.n_rows), 0)::BIGINT AS n_rows,
    coalesce(sum(counted.n_rows) FILTER (value IS NULL), 0)::BIGINT AS n_nulls, n_nulls = 0 AS passed
FROM curated_columns LEFT JOIN curated_values AS counted USING (table_name, column_name)
WHERE column_name NOT LIKE 'meta_latest%'
GROUP BY table_name, column_name
