-- uses: market_share, gapless_event_counts
WITH recent_units AS (
    SELECT *, list(unit_sales) OVER (PARTITION BY acct_id ORDER BY date ROWS 5 PRECEDING) AS units FROM market_share
),
recent_counts AS (
    SELECT *, list(sum_events) OVER (PARTITION BY acct_id ORDER BY date ROWS 5 PRECEDING) AS counts
    FROM gapless_event_counts
)
SELECT len(weights)::INT AS window_months, acct_id, date,
       CASE WHEN len(units) >= window_months THEN list_avg(units[-window_months:]) END AS lagged_unit_sales,
       lagged_unit_sales / nullif(all_product_unit_sales, 0) AS lagged_market_share,
       CASE WHEN len(counts) >= window_months THEN list_avg(counts[-window_months:]) END AS lagged_sum_events,
       CASE WHEN len(counts) >= window_months
            THEN list_dot_product(counts[-window_months:]::DOUBLE[], weights) END AS lagged_weighted_sum_events
FROM (
    SELECT acct_id, date, all_product_unit_sales, units, counts,
           unnest([[0.4, 0.6], [0.2, 0.2, 0.6], [0.1, 0.1, 0.1, 0.1, 0.2, 0.4]]::DOUBLE[][]) AS weights
    FROM recent_units
    JOIN recent_counts USING (acct_id, date)
)
