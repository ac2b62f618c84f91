-- uses: account_product_months
SELECT * EXCLUDE (product_name) FROM account_product_months WHERE product_name = 'Quandrivex'
