-- uses: account_features
SELECT acct_id, count(*) AS month_count,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_slope(y, x) END AS slope,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN max(x) - min(x) >= 1e-9 AND min(y) < max(y) THEN pow(corr(y, x), 2) END AS r_squared
FROM (SELECT acct_id, lagged_weighted_sum_events AS x, unit_sales AS y FROM account_features)
WHERE x IS NOT NULL
GROUP BY acct_id
HAVING count(*) >= 6
