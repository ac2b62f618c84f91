-- uses: account_product_months, month_totals
SELECT product_name, date,
       row_number() OVER (PARTITION BY product_name, date ORDER BY unit_sales DESC, acct_id)::INT AS place,
       acct_id, unit_sales, unit_sales / nullif(all_product_unit_sales, 0) AS market_share
FROM account_product_months
JOIN month_totals USING (date)
WHERE unit_sales > 0
QUALIFY place <= 10
