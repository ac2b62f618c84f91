-- uses: market_share, contact_activity
SELECT * FROM market_share JOIN contact_activity USING (acct_id, date)
