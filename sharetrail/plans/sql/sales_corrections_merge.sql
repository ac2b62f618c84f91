-- uses: load_sales, latest_file_sales
SELECT *,
       CASE WHEN old_unit_sales IS NULL THEN 'insert' WHEN new_unit_sales IS NULL THEN 'delete' ELSE 'update' END
           AS change_type
FROM (
    SELECT acct_id, product_name, date_trunc('month', date)::DATE AS date,
           sum(coalesce(unit_sales, 0))::BIGINT AS old_unit_sales
    FROM load_sales
    GROUP BY 1, 2, 3
)
FULL JOIN (
    SELECT acct_id, product_name, date_trunc('month', date)::DATE AS date,
           sum(coalesce(unit_sales, 0))::BIGINT AS new_unit_sales
    FROM latest_file_sales
    GROUP BY 1, 2, 3
) USING (acct_id, product_name, date)
WHERE acct_id IS NOT NULL AND old_unit_sales IS DISTINCT FROM new_unit_sales
