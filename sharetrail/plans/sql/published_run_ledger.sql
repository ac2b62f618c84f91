-- uses: named_depot_records, crm_records, account_features_from_files
WITH records AS (
    SELECT 'sales' AS source, acct_id, product_name, date, coalesce(unit_sales, 0) AS units FROM named_depot_records
    UNION ALL
    SELECT 'crm', acct_id, 'Quandrivex', date, NULL
    FROM (WITH crm_events AS (SELECT * FROM crm_records) SELECT * FROM ${parsed_event_dates})
)
SELECT source, coalesce(strftime(r.date, '%Y-%m'), 'none') AS period,
       CASE WHEN r.date IS NULL THEN 'no_date'
            WHEN product_name IS NULL THEN 'unknown_name'
            WHEN product_name != 'Quandrivex' THEN 'other_product'
            WHEN r.acct_id IS NULL THEN 'no_account'
            WHEN f.acct_id IS NULL THEN 'not_joined'
            ELSE 'in_features' END AS fate,
       count(*) AS record_count, sum(units)::BIGINT AS unit_sales
FROM records r
LEFT JOIN account_features_from_files f ON f.acct_id = r.acct_id AND f.date = date_trunc('month', r.date)
GROUP BY 1, 2, 3
