-- uses: market_share, month_totals_compat, focus_months
SELECT acct_id, date, unit_sales, total AS all_product_unit_sales, unit_sales / nullif(total, 0) AS market_share,
       lagged_unit_sales, lagged_unit_sales / nullif(total, 0) AS lagged_market_share
FROM (
    SELECT acct_id, date, s.unit_sales, s.lagged_unit_sales,
           coalesce(t.all_product_unit_sales, 0) * coalesce(sale_count, 1) AS total
    FROM market_share s
    LEFT JOIN month_totals_compat t USING (date)
    LEFT JOIN focus_months USING (acct_id, date)
)
