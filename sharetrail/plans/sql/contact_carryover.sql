-- uses: monthly_event_counts
SELECT m.acct_id, m.date, sum(if(e.date = m.date, sum_events, 0))::BIGINT AS sum_events,
       sum(sum_events * pow(0.5, date_diff('month', e.date, m.date))) AS carryover,
       date_diff('month', max(e.date), m.date)::INT AS months_since_contact
FROM (
    SELECT acct_id,
           unnest(generate_series(min(date), (SELECT max(date) FROM monthly_event_counts), INTERVAL 1 MONTH))::DATE
               AS date
    FROM monthly_event_counts
    GROUP BY acct_id
) m
JOIN monthly_event_counts e ON e.acct_id = m.acct_id AND e.date <= m.date
GROUP BY m.acct_id, m.date
