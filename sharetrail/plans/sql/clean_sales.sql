-- uses: normalize_product_names
SELECT * EXCLUDE (raw_name)
FROM normalize_product_names
WHERE product_name IS NOT NULL AND date IS NOT NULL
