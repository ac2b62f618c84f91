-- uses: normalize_product_names
SELECT if(product_name IS NULL, 'unknown_name', 'undated') AS reason, if(product_name IS NULL, raw_name, NULL) AS value
FROM normalize_product_names
WHERE product_name IS NULL OR date IS NULL
