-- uses: market_share_all_products
SELECT * EXCLUDE (product_name) FROM market_share_all_products WHERE product_name = 'Quandrivex'
