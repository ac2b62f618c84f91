-- uses: sales
SELECT month AS date, sum(units)::BIGINT AS all_product_unit_sales
FROM sales
GROUP BY month
