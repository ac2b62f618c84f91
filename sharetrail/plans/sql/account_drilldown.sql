-- uses: market_share, contact_activity, month_totals, monthly_event_counts
SELECT *
FROM market_share FULL JOIN contact_activity USING (acct_id, date)
WHERE acct_id = (
    SELECT acct_id
    FROM market_share
    WHERE acct_id NOT IN (SELECT acct_id FROM monthly_event_counts WHERE date = (SELECT max(date) FROM month_totals))
    GROUP BY acct_id
    ORDER BY sum(unit_sales) DESC, acct_id
    LIMIT 1
)
