-- uses: sales_payloads, well_formed_files
SELECT file_path,
       CASE WHEN file_path NOT LIKE '%.json' OR file_path LIKE '%/%' THEN 'skipped'
            WHEN payload IS NULL THEN 'bad_wrapper'
            WHEN records IS NULL THEN 'bad_payload'
            ELSE 'ok' END AS status,
       strlen(content) AS size_bytes,
       len(records) AS record_count
FROM sales_files
LEFT JOIN sales_payloads USING (file_path)
LEFT JOIN well_formed_files USING (file_path)
