-- uses: delivery_statuses
WITH versions AS (
    SELECT DISTINCT ON (file_path) file_path, delivery_id, content
    FROM (SELECT * FROM sales_files UNION ALL BY NAME SELECT * FROM delivery_statuses WHERE status = 'ok')
    ORDER BY file_path, delivery_id DESC NULLS LAST
)
SELECT s.*, delivery_id
FROM (WITH sales_files AS (SELECT file_path, content FROM versions) SELECT * FROM ${load_sales}) s
JOIN versions USING (file_path)
