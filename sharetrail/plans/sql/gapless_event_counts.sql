-- uses: monthly_event_counts
SELECT acct_id, date, coalesce(sum_events, 0) AS sum_events
FROM (
    SELECT acct_id, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM monthly_event_counts
    GROUP BY acct_id
)
LEFT JOIN monthly_event_counts USING (acct_id, date)
