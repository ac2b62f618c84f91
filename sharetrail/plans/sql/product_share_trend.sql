-- uses: sales, market_calendar
SELECT product_name, date, unit_sales, unit_sales / nullif(all_product_unit_sales, 0) AS market_share,
       (lag(unit_sales, 2) OVER months + lag(unit_sales) OVER months + unit_sales) / 3 AS lagged_unit_sales,
       unit_sales / nullif(lag(unit_sales, 12) OVER months, 0) AS year_ratio
FROM (
    SELECT g.product_name, g.date, all_product_unit_sales, coalesce(sum(units), 0)::BIGINT AS unit_sales
    FROM (
        SELECT product_name, unnest((SELECT list(date) FROM market_calendar)) AS date
        FROM (SELECT DISTINCT product_name FROM sales)
    ) g
    JOIN market_calendar c ON c.date = g.date
    LEFT JOIN sales s ON s.product_name = g.product_name AND s.month = g.date
    GROUP BY ALL
)
WINDOW months AS (PARTITION BY product_name ORDER BY date)
