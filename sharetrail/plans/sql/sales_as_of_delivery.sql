-- uses: load_sales
SELECT acct_id, product_name, date_trunc('month', date)::DATE AS date,
       sum(coalesce(unit_sales, 0))::BIGINT AS unit_sales
FROM load_sales
WHERE acct_id IS NOT NULL
GROUP BY 1, 2, 3
