-- uses: well_formed_files
SELECT file_path, field_name, len(records) AS record_count,
       len([r FOR r IN records IF json_type(r, '$.' || field_name) IS NULL]) AS absent_count,
       len([r FOR r IN records IF json_type(r, '$.' || field_name) = 'NULL']) AS null_count,
       record_count > 0 AND len([r FOR r IN records IF json_exists(r, '$.' || field_name)]) = 0 AS column_missing
FROM (
    SELECT *, unnest(['acct_id', 'product_name', 'date', 'unit_sales', 'created_at']) AS field_name
    FROM well_formed_files
)
