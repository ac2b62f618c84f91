-- uses: clean_sales
SELECT * REPLACE (coalesce(unit_sales, 0) AS unit_sales) FROM clean_sales
