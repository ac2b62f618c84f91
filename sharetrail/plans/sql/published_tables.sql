-- uses: sales, month_totals, market_share, contact_activity, account_features
SELECT 'sales' AS table_name, month AS date, acct_id, units AS measure FROM sales
UNION ALL SELECT 'month_totals', date, NULL, all_product_unit_sales FROM month_totals
UNION ALL SELECT 'market_share', date, acct_id, unit_sales FROM market_share
UNION ALL SELECT 'crm_activity', date, acct_id, sum_events FROM contact_activity
UNION ALL SELECT 'account_features', date, acct_id, unit_sales FROM account_features
