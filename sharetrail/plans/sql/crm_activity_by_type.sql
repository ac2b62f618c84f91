-- uses: contacts, gapless_event_counts
WITH counts AS (
    SELECT acct_id, coalesce(nullif(lower(trimmed), ''), 'unknown') AS event_type, month AS date, count(*) AS events
    FROM (
        SELECT *, regexp_replace(event_type, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS trimmed
        FROM contacts
    )
    GROUP BY 1, 2, 3
)
SELECT *, (lag(sum_events, 2) OVER months + lag(sum_events) OVER months + sum_events) / 3 AS lagged_sum_events,
       lag(sum_events, 2) OVER months * 0.2::DOUBLE + lag(sum_events) OVER months * 0.2::DOUBLE
           + sum_events * 0.6::DOUBLE AS lagged_weighted_sum_events
FROM (
    SELECT acct_id, event_type, date, coalesce(events, 0) AS sum_events
    FROM (SELECT DISTINCT acct_id, event_type FROM counts)
    JOIN gapless_event_counts USING (acct_id)
    LEFT JOIN counts USING (acct_id, event_type, date)
)
WINDOW months AS (PARTITION BY acct_id, event_type ORDER BY date)
