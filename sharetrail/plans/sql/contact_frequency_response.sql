-- uses: account_features
SELECT least((lagged_sum_events * 3)::BIGINT, 10)::INT AS contacts, count(*) AS month_count,
       count(DISTINCT acct_id) AS account_count, avg(unit_sales) AS mean_unit_sales,
       median(unit_sales::DOUBLE) AS median_unit_sales, avg((unit_sales > 0)::INT) AS buying_rate
FROM account_features
WHERE lagged_sum_events IS NOT NULL
GROUP BY 1
