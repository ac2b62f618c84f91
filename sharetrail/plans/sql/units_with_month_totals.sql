-- uses: market_share
SELECT acct_id, date, unit_sales, all_product_unit_sales FROM market_share
