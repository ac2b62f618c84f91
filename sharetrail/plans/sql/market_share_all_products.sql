-- uses: account_product_months, market_calendar
SELECT acct_id, product_name, date, unit_sales, all_product_unit_sales,
       unit_sales / nullif(all_product_unit_sales, 0) AS market_share,
       CASE WHEN count(*) OVER quarter = 3 THEN sum(unit_sales) OVER quarter / 3 END AS lagged_unit_sales,
       lagged_unit_sales / nullif(all_product_unit_sales, 0) AS lagged_market_share
FROM (
    SELECT acct_id, product_name, date, coalesce(unit_sales, 0) AS unit_sales, all_product_unit_sales
    FROM (
        SELECT acct_id, product_name, unnest((SELECT list(date) FROM market_calendar)) AS date
        FROM (SELECT DISTINCT acct_id, product_name FROM account_product_months)
    )
    JOIN market_calendar USING (date)
    LEFT JOIN account_product_months USING (acct_id, product_name, date)
)
WINDOW quarter AS (PARTITION BY acct_id, product_name ORDER BY date ROWS 2 PRECEDING)
