-- uses: clean_sales
SELECT * FROM clean_sales WHERE product_name = 'Quandrivex'
