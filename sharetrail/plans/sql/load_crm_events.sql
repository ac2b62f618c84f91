-- uses: crm_records
SELECT * REPLACE (TRY_CAST(date AS DATE) AS date)
FROM crm_records
WHERE acct_id IS NOT NULL
  AND regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') AND date NOT LIKE '0000%' AND TRY_CAST(date AS DATE) IS NOT NULL
