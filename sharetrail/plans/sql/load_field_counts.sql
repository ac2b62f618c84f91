-- uses: required_fields_audit, depot_records, crm_fields, crm_records
WITH delivered AS (
    SELECT 'sales' AS source, field_name, record_count, absent_count, null_count FROM required_fields_audit
    UNION ALL
    SELECT 'crm', field_name, 1, (place > len(fields))::INT, (place <= len(fields) AND fields[place] IS NULL)::INT
    FROM (
        SELECT *, list_position(header, field_name) AS place
        FROM (SELECT *, unnest(['acct_id', 'event_type', 'date']) AS field_name FROM crm_fields)
    )
), usable AS (
    SELECT 'sales' AS source, unnest(['acct_id', 'product_name', 'date', 'unit_sales', 'created_at']) AS field_name,
           unnest([count(acct_id), count(product_name), count(date), count(unit_sales), count(created_at)]) AS usable
    FROM depot_records
    UNION ALL
    SELECT 'crm', unnest(['acct_id', 'event_type', 'date']), unnest([count(acct_id), count(event_type), count(date)])
    FROM (WITH crm_events AS (SELECT * FROM crm_records) SELECT * FROM ${parsed_event_dates})
)
SELECT source, field_name, coalesce(sum(record_count), 0)::BIGINT AS record_count,
       coalesce(sum(absent_count), 0)::BIGINT AS absent_count, coalesce(sum(null_count), 0)::BIGINT AS null_count,
       (coalesce(sum(record_count - absent_count - null_count), 0) - usable)::BIGINT AS bad_form_count
FROM usable LEFT JOIN delivered USING (source, field_name)
GROUP BY source, field_name, usable
