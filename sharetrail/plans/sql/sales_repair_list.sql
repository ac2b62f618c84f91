-- uses: well_formed_files, first_entries
-- The layout of record_json is open, so that column is left out.
WITH fields AS (
    SELECT file_path, record_number, field_name, nullif(json_type(r, '$.' || field_name), 'NULL') AS kind,
           r ->> ('$.' || field_name) AS text
    FROM (
        SELECT file_path, unnest(records) AS r, generate_subscripts(records, 1) AS record_number FROM well_formed_files
    ), (VALUES ('acct_id'), ('product_name'), ('date'), ('unit_sales'), ('created_at')) AS names(field_name)
), judged AS (
    SELECT *, CASE field_name
        WHEN 'unit_sales' THEN kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(text AS BIGINT) IS NOT NULL
        WHEN 'date' THEN strftime(TRY_CAST(text AS DATE), '%Y-%m-%d') = text AND text NOT LIKE '0000%'
        WHEN 'created_at'
            THEN strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text AND text NOT LIKE '0000%'
        ELSE kind = 'VARCHAR' END AS has_form,
        regexp_replace(text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS trimmed
    FROM fields
)
SELECT file_path, record_number, field_name,
       CASE WHEN kind IS NULL THEN if(field_name IN ('date', 'product_name'), 'missing', NULL)
            WHEN has_form IS NOT TRUE THEN 'bad_form'
            WHEN field_name = 'product_name' AND canonical IS NULL THEN 'unknown_name' END AS reason,
       if(kind = 'VARCHAR', text, NULL) AS value_text,
       bool_or(field_name IN ('date', 'product_name')) OVER (PARTITION BY file_path, record_number) AS dropped
FROM judged
LEFT JOIN first_entries ON spelling = trimmed
WHERE reason IS NOT NULL
