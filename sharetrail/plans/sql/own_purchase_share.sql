-- uses: account_product_months
SELECT *, focus_units / nullif(account_units, 0) AS own_share,
       sum(focus_units) OVER quarter / nullif(sum(account_units) OVER quarter, 0) AS trailing_own_share
FROM (
    SELECT acct_id, date, sum(if(product_name = 'Quandrivex', unit_sales, 0))::BIGINT AS focus_units,
           sum(unit_sales)::BIGINT AS account_units
    FROM account_product_months
    GROUP BY acct_id, date
)
WINDOW quarter AS (PARTITION BY acct_id ORDER BY date RANGE INTERVAL 2 MONTH PRECEDING)
