-- uses: sales
SELECT acct_id, product_name, month AS date, count(*) AS sale_count, sum(units)::BIGINT AS unit_sales
FROM sales
WHERE acct_id IS NOT NULL
GROUP BY acct_id, product_name, month
