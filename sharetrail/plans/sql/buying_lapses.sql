-- uses: focus_months, month_totals, contacts
WITH gaps AS (
    SELECT acct_id, (date + INTERVAL 1 MONTH)::DATE AS first_month,
           coalesce(lead(date) OVER months - INTERVAL 1 MONTH, (SELECT max(date) FROM month_totals))::DATE
               AS last_month,
           lead(date) OVER months IS NOT NULL AS won_back
    FROM focus_months
    WHERE unit_sales > 0
    WINDOW months AS (PARTITION BY acct_id ORDER BY date)
)
SELECT g.acct_id, first_month, last_month, date_diff('month', first_month, last_month)::INT + 1 AS month_count,
       count(c.date) AS sum_events, won_back
FROM gaps g
LEFT JOIN contacts c ON c.acct_id = g.acct_id AND c.month BETWEEN first_month AND last_month
WHERE date_diff('month', first_month, last_month) >= 2
GROUP BY g.acct_id, first_month, last_month, won_back
