-- uses: account_product_months
WITH sums AS (SELECT acct_id, date, sum(unit_sales) AS units FROM account_product_months GROUP BY ALL),
series AS (
    SELECT acct_id, date, coalesce(units, 0) AS units
    FROM (
        SELECT acct_id, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
        FROM sums
        GROUP BY acct_id
    )
    LEFT JOIN sums USING (acct_id, date)
),
compared AS (
    SELECT *, count(*) OVER earlier AS months, avg(units) OVER earlier AS prior_mean,
           stddev_samp(units) OVER earlier AS prior_stddev, 6 * units - sum(units) OVER earlier AS excess,
           6 * sum(units * units) OVER earlier - sum(units) OVER earlier * sum(units) OVER earlier AS scatter
    FROM series
    WINDOW earlier AS (PARTITION BY acct_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
)
SELECT acct_id, date, units::BIGINT AS unit_sales, prior_mean, prior_stddev
FROM compared
WHERE months = 6 AND scatter > 0 AND excess > 0 AND 30 * excess * excess > 9 * 36 * scatter
