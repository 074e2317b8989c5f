-- How many rows hold each value, null included, in each curated column.
-- with: curated_rows, curated_columns
SELECT table_name, column_name, to_json(stored) ->> column_name AS value, count(*) AS n_rows
FROM curated_rows AS stored JOIN curated_columns USING (table_name)
GROUP BY ALL
