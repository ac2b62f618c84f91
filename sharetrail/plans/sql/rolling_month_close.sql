-- uses: sales_file_audit, delivery_statuses
WITH well_formed AS (
    SELECT *, nullif(regexp_extract(file_path, '(\d{4}-(?:0[1-9]|1[0-2]))-01\.json$', 1), '') AS file_month
    FROM (
        SELECT * FROM sales_files JOIN sales_file_audit USING (file_path)
        UNION ALL BY NAME
        SELECT * FROM delivery_statuses
    )
    WHERE status = 'ok'
), marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER in_order AS loads, row_number() OVER in_order AS place,
           file_month < if(
               delivery_id IS NULL, max(file_month) FILTER (delivery_id IS NULL) OVER (), strftime(arrived_at, '%Y-%m')
           ) AS closes
    FROM well_formed
    WINDOW in_order AS (PARTITION BY file_path ORDER BY delivery_id NULLS FIRST)
), states AS (
    SELECT file_path, max(delivery_id) FILTER (loads) AS delivery_id, count(*) FILTER (loads) AS load_count,
           coalesce(bool_or(closes), false) AS closed, max(delivery_id) FILTER (closes) AS closed_by,
           arg_max(content, place) AS content
    FROM (FROM marked QUALIFY place <= coalesce(min(place) FILTER (closes) OVER (PARTITION BY file_path), place))
    GROUP BY file_path
)
SELECT file_path, delivery_id, load_count, closed, closed_by, count(date) AS sale_count,
       coalesce(sum(unit_sales), 0)::BIGINT AS unit_sales
FROM states
LEFT JOIN (WITH sales_files AS (SELECT file_path, content FROM states) SELECT * FROM ${load_sales}) USING (file_path)
GROUP BY ALL
