-- uses: clean_sales
SELECT *, date_trunc('month', date)::DATE AS month, coalesce(unit_sales, 0) AS units
FROM clean_sales
