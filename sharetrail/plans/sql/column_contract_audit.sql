-- uses: month_totals, market_share, account_features
WITH filled AS (
    SELECT 'sale_records' AS stage, count(*) AS row_count,
           count(COLUMNS(['acct_id', 'product_name', 'date', 'unit_sales', 'created_at']))
    FROM sale_records
    UNION ALL BY NAME
    SELECT 'crm_events' AS stage, count(*) AS row_count, count(COLUMNS(['acct_id', 'event_type', 'date']))
    FROM crm_events
    UNION ALL BY NAME
    SELECT 'month_totals' AS stage, count(*) AS row_count, count(COLUMNS(['date', 'all_product_unit_sales']))
    FROM month_totals
    UNION ALL BY NAME
    SELECT 'market_share' AS stage, count(*) AS row_count,
           count(COLUMNS(['acct_id', 'date', 'market_share', 'lagged_unit_sales', 'lagged_market_share']))
    FROM market_share
    UNION ALL BY NAME
    SELECT 'account_features' AS stage, count(*) AS row_count,
           count(COLUMNS(['acct_id', 'date', 'sum_events', 'lagged_sum_events', 'lagged_weighted_sum_events']))
    FROM account_features
)
SELECT stage, column_name, row_count, row_count - filled_count AS null_count,
       row_count > 0 AND filled_count = 0 AS all_null
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (stage, row_count)) INTO NAME column_name VALUE filled_count)
