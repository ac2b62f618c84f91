-- uses: focus_months, month_totals
WITH purchases AS (
    SELECT *, min(date) OVER (PARTITION BY acct_id) AS cohort_month FROM focus_months WHERE unit_sales > 0
),
ages AS (
    SELECT cohort_month, count(DISTINCT acct_id) AS cohort_size,
           unnest(generate_series(cohort_month, (SELECT max(date) FROM month_totals), INTERVAL 1 MONTH))::DATE AS date
    FROM purchases
    GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS age_months, cohort_size,
       count(acct_id) AS buyer_count, coalesce(sum(unit_sales), 0)::BIGINT AS unit_sales,
       count(acct_id) / cohort_size AS retention
FROM ages
LEFT JOIN purchases USING (cohort_month, date)
GROUP BY cohort_month, date, cohort_size
