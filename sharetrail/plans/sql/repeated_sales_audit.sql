-- uses: sales
SELECT product_name, month AS date, count(*) AS sale_count, sum(units)::BIGINT AS unit_sales,
       count(*) FILTER (copy > 1) AS surplus_count, sum(if(copy > 1, units, 0))::BIGINT AS surplus_units,
       count(DISTINCT acct_id) FILTER (account_rows > 1) AS multi_row_accounts
FROM (
    SELECT *, row_number() OVER (PARTITION BY acct_id, product_name, date, unit_sales, created_at) AS copy,
           count(*) OVER (PARTITION BY acct_id, product_name, month) AS account_rows
    FROM sales
)
GROUP BY product_name, month
