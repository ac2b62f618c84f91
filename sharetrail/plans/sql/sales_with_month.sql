-- uses: clean_sales
SELECT *, date_trunc('month', date)::DATE AS sales_month FROM clean_sales
