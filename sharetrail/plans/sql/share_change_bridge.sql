-- uses: sales, month_totals
WITH sums AS (
    SELECT acct_id, product_name, month, sum(units) AS units FROM sales GROUP BY ALL
), dated AS (
    SELECT *, min(month) FILTER (units > 0) OVER (PARTITION BY acct_id, product_name) AS first_purchase FROM sums
), pairs AS (
    SELECT acct_id, product_name, first_purchase, (month + to_months(later))::DATE AS date,
           sum(units * later) AS previous, sum(units * (1 - later)) AS current
    FROM dated, (VALUES (0), (1)) AS sides(later)
    GROUP BY ALL
)
SELECT product_name, p.date,
       CASE WHEN acct_id IS NULL THEN 'no_account'
            WHEN previous > 0 AND current > 0 THEN 'retained'
            WHEN previous > 0 THEN 'lost'
            WHEN p.date = first_purchase THEN 'new'
            WHEN current > 0 THEN 'returning'
            ELSE 'other' END AS movement,
       count(acct_id) AS account_count, sum(previous)::BIGINT AS previous_units, sum(current)::BIGINT AS unit_sales,
       sum(current) / max(now.all_product_unit_sales) - sum(previous) / max(earlier.all_product_unit_sales)
           AS share_change
FROM pairs p
JOIN month_totals now ON now.date = p.date AND now.all_product_unit_sales != 0
JOIN month_totals earlier ON earlier.date = p.date - INTERVAL 1 MONTH AND earlier.all_product_unit_sales != 0
GROUP BY ALL
