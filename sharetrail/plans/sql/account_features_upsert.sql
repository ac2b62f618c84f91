-- uses: account_features, month_totals, contacts
WITH early_records AS (
    SELECT * FROM sale_records WHERE coalesce(created_at, date) < (SELECT max(date) FROM month_totals)
),
early_events AS (
    SELECT acct_id, event_type, c.date::VARCHAR AS date
    FROM contacts c
    WHERE c.date < (SELECT max(date) FROM month_totals)
),
earlier AS (
    WITH sale_records AS (SELECT * FROM early_records), crm_events AS (SELECT * FROM early_events)
    SELECT * FROM ${account_features}
)
SELECT later.*,
       CASE WHEN earlier.acct_id IS NULL THEN 'insert'
            WHEN later IS DISTINCT FROM earlier THEN 'update'
            ELSE 'none' END AS change_type
FROM account_features later
LEFT JOIN earlier ON earlier.acct_id = later.acct_id AND earlier.date = later.date
