-- uses: delivery_statuses
WITH versions AS (
    SELECT *, lead(state) OVER (PARTITION BY file_path ORDER BY state) AS next_state, state || ' ' || file_path AS name
    FROM (
        SELECT file_path, delivery_id, content, dense_rank() OVER (ORDER BY delivery_id NULLS FIRST) AS state
        FROM (SELECT * FROM sales_files UNION ALL BY NAME SELECT * FROM delivery_statuses WHERE status = 'ok')
    )
), shares AS (
    SELECT {'acct_id': acct_id, 'product_name': product_name, 'date': date_trunc('month', date)::DATE} AS cell,
           state, next_state, sum(coalesce(unit_sales, 0)) AS units
    FROM (WITH sales_files AS (SELECT name AS file_path, content FROM versions) SELECT * FROM ${load_sales}) s
    JOIN versions ON name = s.file_path
    WHERE acct_id IS NOT NULL
    GROUP BY ALL
), states AS (
    SELECT t.cell, t.state, sum(units)::BIGINT AS unit_sales
    FROM (SELECT cell, state FROM shares UNION SELECT cell, next_state FROM shares) t
    LEFT JOIN shares s ON s.cell = t.cell AND s.state <= t.state AND t.state < coalesce(s.next_state, t.state + 1)
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM states JOIN (SELECT DISTINCT state, delivery_id FROM versions) USING (state)
    QUALIFY unit_sales IS DISTINCT FROM lag(unit_sales) OVER (PARTITION BY cell ORDER BY state)
)
SELECT cell.*, count(unit_sales) OVER in_order AS version, unit_sales, delivery_id AS valid_from,
       lead(delivery_id) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY cell ORDER BY state)
QUALIFY unit_sales IS NOT NULL
