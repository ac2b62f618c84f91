-- uses: trimmed_records, first_entries
SELECT acct_id, canonical AS product_name, date, unit_sales, created_at, trimmed_records.product_name AS raw_name
FROM trimmed_records
LEFT JOIN first_entries USING (spelling)
