-- uses: gapless_event_counts
SELECT acct_id, date, sum_events,
       (lag(sum_events, 2) OVER months + lag(sum_events) OVER months + sum_events) / 3 AS lagged_sum_events,
       lag(sum_events, 2) OVER months * 0.2::DOUBLE + lag(sum_events) OVER months * 0.2::DOUBLE
           + sum_events * 0.6::DOUBLE AS lagged_weighted_sum_events
FROM gapless_event_counts
WINDOW months AS (PARTITION BY acct_id ORDER BY date)
