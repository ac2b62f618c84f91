SELECT file_path, content ->> '$[0]' AS payload
FROM (
    SELECT file_path, CASE WHEN json_valid(content) THEN content END AS content
    FROM sales_files
    WHERE file_path LIKE '%.json' AND file_path NOT LIKE '%/%' AND starts_with(content, '["')
)
WHERE json_array_length(content) = 1
