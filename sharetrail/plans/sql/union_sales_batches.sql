-- uses: typed_file_records
SELECT * EXCLUDE (day_text) FROM typed_file_records UNION ALL BY NAME SELECT * FROM sale_records
