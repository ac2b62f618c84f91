-- uses: market_share
SELECT acct_id, date, lagged_unit_sales, lagged_market_share FROM market_share
