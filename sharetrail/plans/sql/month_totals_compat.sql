-- uses: sales
SELECT month AS date,
       CASE WHEN count(DISTINCT product_name) = (SELECT count(DISTINCT canonical) FROM product_aliases)
            THEN sum(units)::BIGINT END AS all_product_unit_sales
FROM sales
GROUP BY month
