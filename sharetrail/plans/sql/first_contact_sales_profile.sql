-- uses: focus_months, month_totals, contacts
WITH offsets AS (
    SELECT acct_id, min(month) AS contacted, unnest(range(-6, 7))::INT AS offset_months
    FROM contacts
    GROUP BY acct_id
    HAVING contacted - INTERVAL 6 MONTH >= (SELECT min(date) FROM month_totals)
       AND contacted + INTERVAL 6 MONTH <= (SELECT max(date) FROM month_totals)
)
SELECT offset_months, count(*) AS account_count, count(*) FILTER (unit_sales > 0) AS buyer_count,
       avg(coalesce(unit_sales, 0)) AS mean_unit_sales
FROM offsets o
LEFT JOIN focus_months f ON f.acct_id = o.acct_id AND f.date = contacted + to_months(offset_months)
GROUP BY offset_months
