-- uses: sales_field_values
WITH types AS (
    SELECT file_path, field_name, count(kind) AS value_count, list(kind) AS kinds,
           CASE WHEN count(DISTINCT kind) <= 1 THEN coalesce(min(kind), 'null')
                WHEN string_agg(DISTINCT kind ORDER BY kind) IN ('integer,number', 'date,timestamp') THEN max(kind)
                ELSE 'text' END AS type
    FROM sales_field_values
    GROUP BY GROUPING SETS ((file_path, field_name), (field_name))
), usual AS (
    SELECT DISTINCT ON (field_name) field_name, coalesce(kind, 'null') AS usual_kind
    FROM sales_field_values
    GROUP BY field_name, kind
    ORDER BY field_name, count(kind) DESC, kind
)
SELECT own.file_path, field_name, own.value_count, own.type AS file_type, merged.type AS merged_type, usual_kind,
       len([kind FOR kind IN own.kinds IF kind != usual_kind]) AS conflict_count
FROM types own
JOIN (SELECT field_name, type FROM types WHERE file_path IS NULL) merged USING (field_name)
JOIN usual USING (field_name)
WHERE own.file_path IS NOT NULL
