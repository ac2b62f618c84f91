-- uses: sales
SELECT month AS date, product_name, count(*) AS sale_count, sum(units)::BIGINT AS unit_sales,
       sum(sum(units)) OVER (PARTITION BY month)::BIGINT AS all_product_unit_sales
FROM sales
GROUP BY month, product_name
