-- uses: sales
SELECT *, focus_units / nullif(area_units, 0) AS area_share,
       area_share / nullif(sum(focus_units) OVER everywhere / nullif(sum(area_units) OVER everywhere, 0), 0)
           AS share_index
FROM (
    SELECT area_id, month AS date, sum(if(product_name = 'Quandrivex', units, 0))::BIGINT AS focus_units,
           sum(units)::BIGINT AS area_units
    FROM sales
    LEFT JOIN account_areas USING (acct_id)
    GROUP BY area_id, month
)
WINDOW everywhere AS (PARTITION BY date)
