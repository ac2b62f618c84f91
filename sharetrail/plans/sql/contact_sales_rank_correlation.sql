-- uses: account_features
SELECT period, count(*) AS pair_count, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (
    SELECT period, (rank() OVER by_events + count(*) OVER by_events) / 2 AS x,
           (rank() OVER by_units + count(*) OVER by_units) / 2 AS y
    FROM (SELECT *, unnest([strftime(date, '%Y'), 'all']) AS period FROM account_features)
    WINDOW by_events AS (PARTITION BY period ORDER BY sum_events), by_units AS (PARTITION BY period ORDER BY unit_sales)
)
GROUP BY period
