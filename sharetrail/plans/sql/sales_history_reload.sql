-- uses: delivery_outcomes
WITH versions AS (
    SELECT d.file_path, d.delivery_id, content
    FROM (SELECT * FROM sales_files UNION ALL BY NAME SELECT * FROM sales_refreshes) d
    JOIN delivery_outcomes o ON o.file_path = d.file_path AND o.delivery_id IS NOT DISTINCT FROM d.delivery_id
    WHERE outcome = 'current'
)
SELECT s.*, delivery_id
FROM (WITH sales_files AS (SELECT file_path, content FROM versions) SELECT * FROM ${load_sales}) s
JOIN versions USING (file_path)
