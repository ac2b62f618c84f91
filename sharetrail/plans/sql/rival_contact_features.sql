-- uses: monthly_event_counts, monthly_rival_counts
WITH counts AS (SELECT * FROM monthly_event_counts FULL JOIN monthly_rival_counts USING (acct_id, date))
SELECT *, CASE WHEN count(*) OVER quarter = 3 THEN sum(sum_events) OVER quarter / 3 END AS lagged_sum_events,
       CASE WHEN count(*) OVER quarter = 3 THEN sum(sum_rival_events) OVER quarter / 3 END AS lagged_rival_events,
       lagged_sum_events / nullif(lagged_sum_events + lagged_rival_events, 0) AS share_of_voice
FROM (
    SELECT acct_id, date, coalesce(sum_events, 0) AS sum_events, coalesce(sum_rival_events, 0) AS sum_rival_events
    FROM (
        SELECT acct_id, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
        FROM counts
        GROUP BY acct_id
    )
    LEFT JOIN counts USING (acct_id, date)
)
WINDOW quarter AS (PARTITION BY acct_id ORDER BY date ROWS 2 PRECEDING)
