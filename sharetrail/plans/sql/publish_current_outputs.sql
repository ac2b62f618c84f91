-- uses: latest_file_sales, crm_records
WITH sale_records AS (SELECT * FROM latest_file_sales),
     crm_events AS (SELECT * FROM crm_records),
     product_aliases AS (
         SELECT DISTINCT 0 AS entry_id, product_name AS spelling, product_name AS canonical FROM latest_file_sales
     )
SELECT table_name, date, count(*) AS row_count, count(DISTINCT acct_id) AS account_count,
       sum(measure)::BIGINT AS control_total
FROM ${published_tables}
GROUP BY table_name, date
