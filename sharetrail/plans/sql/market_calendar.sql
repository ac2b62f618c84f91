-- uses: month_totals
SELECT date, coalesce(all_product_unit_sales, 0) AS all_product_unit_sales
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date FROM month_totals)
LEFT JOIN month_totals USING (date)
