-- uses: market_share, main_buyer
SELECT * FROM market_share SEMI JOIN main_buyer USING (acct_id)
