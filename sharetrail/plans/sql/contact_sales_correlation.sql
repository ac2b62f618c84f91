-- uses: account_features
WITH pairs AS (
    SELECT crm_measure,
           unnest(['unit_sales', 'market_share', 'lagged_unit_sales', 'lagged_market_share']) AS sales_measure
    FROM (SELECT unnest(['sum_events', 'lagged_sum_events', 'lagged_weighted_sum_events']) AS crm_measure)
),
paired_values AS (
    UNPIVOT (
        UNPIVOT account_features ON sum_events, lagged_sum_events, lagged_weighted_sum_events
        INTO NAME crm_measure VALUE x
    )
    ON unit_sales, market_share, lagged_unit_sales, lagged_market_share INTO NAME sales_measure VALUE y
)
SELECT crm_measure, sales_measure, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
LEFT JOIN paired_values USING (crm_measure, sales_measure)
GROUP BY crm_measure, sales_measure
