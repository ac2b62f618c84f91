-- uses: sales, market_share, contact_activity, account_features
SELECT acct_id, coalesce(s.months, 0) AS share_months, coalesce(a.months, 0) AS activity_months,
       coalesce(f.months, 0) AS joined_months,
       CASE WHEN sold IS NULL THEN 'no_sales'
            WHEN s.months IS NULL THEN 'no_focus_sales'
            WHEN a.months IS NULL THEN 'no_events'
            WHEN f.months IS NULL THEN 'no_overlap'
            ELSE 'joined' END AS status
FROM (SELECT DISTINCT acct_id, true AS sold FROM sales WHERE acct_id IS NOT NULL)
FULL JOIN (SELECT acct_id, count(*)::INT AS months FROM contact_activity GROUP BY acct_id) a USING (acct_id)
LEFT JOIN (SELECT acct_id, count(*)::INT AS months FROM market_share GROUP BY acct_id) s USING (acct_id)
LEFT JOIN (SELECT acct_id, count(*)::INT AS months FROM account_features GROUP BY acct_id) f USING (acct_id)
