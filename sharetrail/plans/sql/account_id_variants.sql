-- uses: sales, contacts
SELECT acct_id, first_value(acct_id) OVER most_frequent_first AS usual_id, sale_count, event_count
FROM (
    SELECT acct_id, count(*) FILTER (is_sale) AS sale_count, count(*) FILTER (NOT is_sale) AS event_count,
           lower(regexp_replace(acct_id, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS folded
    FROM (SELECT acct_id, true AS is_sale FROM sales UNION ALL SELECT acct_id, false FROM contacts)
    WHERE acct_id IS NOT NULL
    GROUP BY acct_id
)
WINDOW most_frequent_first AS (PARTITION BY folded ORDER BY sale_count + event_count DESC, acct_id)
QUALIFY acct_id != usual_id
