-- uses: normalize_product_names
SELECT created_at::DATE AS recorded_on, count(*) AS row_count, count(*) - count(product_name) AS unknown_name_count,
       count(*) - count(acct_id) AS no_account_count, count(*) - count(date) AS no_date_count,
       count(*) - count(unit_sales) AS no_units_count,
       count(*) FILTER (date < date_trunc('month', created_at)) AS late_count
FROM normalize_product_names
WHERE created_at IS NOT NULL
GROUP BY 1
