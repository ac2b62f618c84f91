-- uses: sales_file_audit, delivery_statuses
WITH closed AS (
    SELECT file_path, nullif(regexp_extract(file_path, '(\d{4}-(?:0[1-9]|1[0-2]))-01\.json$', 1), '') AS file_month
    FROM sales_file_audit
    WHERE status = 'ok'
    QUALIFY file_month < max(file_month) OVER ()
)
SELECT file_path, delivery_id,
       CASE WHEN status != 'ok' THEN status
            WHEN row_number() OVER newest_first = 1 THEN 'current'
            ELSE 'superseded' END AS outcome
FROM (
    SELECT file_path, NULL AS delivery_id, status FROM sales_file_audit
    UNION ALL
    SELECT file_path, delivery_id, if(file_path IN (SELECT file_path FROM closed), 'closed', status)
    FROM delivery_statuses
)
WINDOW newest_first AS (PARTITION BY file_path, status ORDER BY delivery_id DESC NULLS LAST)
