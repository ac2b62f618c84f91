-- uses: sales
SELECT *, sum(unit_sales) OVER (PARTITION BY date ORDER BY delay_months)::BIGINT AS cumulative_units,
       cumulative_units / nullif(sum(unit_sales) OVER (PARTITION BY date), 0) AS completeness
FROM (
    SELECT month AS date, date_diff('month', month, date_trunc('month', created_at))::INT AS delay_months,
           count(*) AS sale_count, sum(units)::BIGINT AS unit_sales
    FROM sales
    WHERE created_at IS NOT NULL
    GROUP BY 1, 2
)
