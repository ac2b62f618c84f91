-- uses: account_features
WITH pairs AS (
    SELECT a.acct_id, lag_months, ln(1 + a.sum_events) AS x, ln(1 + greatest(b.unit_sales, 0)) AS y
    FROM (SELECT *, unnest(range(-6, 7))::INT AS lag_months FROM account_features) a
    JOIN account_features b ON b.acct_id = a.acct_id AND b.date = a.date + to_months(lag_months)
),
remainders AS (
    SELECT lag_months, x - avg(x) OVER account AS dx, y - avg(y) OVER account AS dy
    FROM pairs
    WINDOW account AS (PARTITION BY acct_id, lag_months)
)
SELECT lag_months, count(dx) AS pair_count,
       CASE WHEN max(abs(dx)) > 1e-12 AND max(abs(dy)) > 1e-12 THEN corr(dx, dy) END AS correlation
FROM (SELECT unnest(range(-6, 7))::INT AS lag_months)
LEFT JOIN remainders USING (lag_months)
GROUP BY lag_months
