-- uses: market_share, market_share_compat, focus_months
SELECT acct_id, date, sale_count, s.market_share, c.market_share AS legacy_market_share,
       if(c.all_product_unit_sales = 0, 'voided', 'inflated') AS cause
FROM market_share s
JOIN market_share_compat c USING (acct_id, date)
JOIN focus_months USING (acct_id, date)
WHERE s.market_share IS DISTINCT FROM c.market_share
