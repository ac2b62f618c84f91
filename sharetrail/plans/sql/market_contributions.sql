-- uses: clean_sales
SELECT product_name AS product, date, unit_sales, 1 AS sale_count FROM clean_sales
