-- uses: account_product_months
SELECT *, row_number() OVER largest_first AS place,
       sum(unit_sales) OVER largest_first / sum(unit_sales) OVER product_year AS cumulative_share,
       (10 - 10 * (sum(unit_sales) OVER largest_first - unit_sales) // sum(unit_sales) OVER product_year)::INT AS decile
FROM (
    SELECT product_name, year(date)::INT AS sales_year, acct_id, sum(unit_sales)::BIGINT AS unit_sales
    FROM account_product_months
    GROUP BY ALL
)
WHERE unit_sales > 0
WINDOW product_year AS (PARTITION BY product_name, sales_year),
       largest_first AS (PARTITION BY product_name, sales_year ORDER BY unit_sales DESC, acct_id)
