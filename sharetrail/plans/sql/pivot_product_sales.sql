-- uses: sales
SELECT *,
       unit_sales_quandrivex + unit_sales_plimsorin + unit_sales_drozzafen + unit_sales_tulvexamor
           + unit_sales_wumbritol + unit_sales_yarnoquil + unit_sales_oskrevane + unit_sales_fendrizool
           AS complete_total
FROM (
    SELECT month AS date,
           sum(units) FILTER (product_name = 'Quandrivex')::BIGINT AS unit_sales_quandrivex,
           sum(units) FILTER (product_name = 'Plimsorin')::BIGINT AS unit_sales_plimsorin,
           sum(units) FILTER (product_name = 'Drozzafen')::BIGINT AS unit_sales_drozzafen,
           sum(units) FILTER (product_name = 'Tulvexamor')::BIGINT AS unit_sales_tulvexamor,
           sum(units) FILTER (product_name = 'Wumbritol')::BIGINT AS unit_sales_wumbritol,
           sum(units) FILTER (product_name = 'Yarnoquil')::BIGINT AS unit_sales_yarnoquil,
           sum(units) FILTER (product_name = 'Oskrevane')::BIGINT AS unit_sales_oskrevane,
           sum(units) FILTER (product_name = 'Fendrizool')::BIGINT AS unit_sales_fendrizool
    FROM sales
    GROUP BY month
)
