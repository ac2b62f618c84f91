-- uses: market_share
SELECT acct_id, date, s.market_share FROM market_share s
