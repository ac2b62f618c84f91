-- uses: focus_sales
SELECT coalesce(first(acct_id ORDER BY sale_count DESC, acct_id), '') AS acct_id
FROM (SELECT acct_id, count(*) AS sale_count FROM focus_sales WHERE acct_id IS NOT NULL GROUP BY acct_id)
