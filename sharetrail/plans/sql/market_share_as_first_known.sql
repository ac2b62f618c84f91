-- uses: sales
WITH timed AS (SELECT *, if(created_at < month + INTERVAL 1 MONTH, units, 0) AS early_units FROM sales),
totals AS (SELECT month, sum(early_units) AS early_total, sum(units) AS total FROM timed GROUP BY month)
SELECT acct_id, month AS date,
       sum(early_units)::BIGINT AS first_unit_sales, sum(early_units) / nullif(early_total, 0) AS first_market_share,
       sum(units)::BIGINT AS unit_sales, sum(units) / nullif(total, 0) AS market_share
FROM timed
JOIN totals USING (month)
WHERE acct_id IS NOT NULL AND product_name = 'Quandrivex'
GROUP BY acct_id, month, early_total, total
