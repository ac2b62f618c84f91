-- uses: refused_sales, typed_file_records, first_entries, sales_file_audit, all_contact_records
WITH refused_contacts AS (
    SELECT if(file_path IS NULL, 'crm_events', 'crm_files') AS input_table, file_path,
           CASE WHEN coalesce(date, '') = '' THEN 'date_missing'
                WHEN NOT regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN 'date_bad_format'
                WHEN date LIKE '0000%' OR TRY_CAST(date AS DATE) IS NULL THEN 'date_no_such_day'
                WHEN acct_id IS NULL THEN 'no_account' END AS reason,
           if(reason = 'no_account', NULL, date) AS value
    FROM all_contact_records
),
headers AS (
    SELECT file_path, string_split(replace(regexp_extract(content, '[^\r\n]+'), '"', ''), ',') AS header,
           [name FOR name IN ['acct_id', 'event_type', 'date'] IF NOT list_contains(header, name)] AS missing
    FROM crm_files
),
refused AS (
    SELECT * FROM refused_contacts WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'crm_files', file_path, 'missing_columns', array_to_string(missing, ', ') FROM headers WHERE missing != []
    UNION ALL
    SELECT 'sale_records', NULL, * FROM refused_sales
    UNION ALL
    SELECT 'sales_files', file_path, status, file_path FROM sales_file_audit WHERE status LIKE 'bad%'
    UNION ALL
    SELECT 'sales_files', file_path, if(canonical IS NULL, 'unknown_name', 'undated'),
           if(canonical IS NULL, product_name, day_text)
    FROM typed_file_records
    LEFT JOIN first_entries
        ON spelling = regexp_replace(product_name, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
    WHERE canonical IS NULL OR date IS NULL
)
SELECT input_table, reason, count(*) AS row_count, count(DISTINCT file_path) AS file_count, min(value) AS example
FROM refused
GROUP BY input_table, reason
