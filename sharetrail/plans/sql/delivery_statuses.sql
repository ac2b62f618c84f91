SELECT r.*, status
FROM sales_refreshes r
JOIN (
    WITH sales_files AS (SELECT delivery_id || ' ' || file_path AS file_path, content FROM sales_refreshes)
    SELECT * FROM ${sales_file_audit}
) a ON a.file_path = r.delivery_id || ' ' || r.file_path
