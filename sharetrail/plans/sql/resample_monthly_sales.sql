-- uses: account_product_months
SELECT acct_id, product_name, date,
       row_number() OVER (PARTITION BY acct_id, product_name ORDER BY date)::INT AS month_number,
       coalesce(sale_count, 0) AS sale_count, coalesce(unit_sales, 0) AS unit_sales
FROM (
    SELECT acct_id, product_name, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM account_product_months
    GROUP BY acct_id, product_name
)
LEFT JOIN account_product_months USING (acct_id, product_name, date)
