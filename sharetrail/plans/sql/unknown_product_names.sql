-- uses: trimmed_records
SELECT coalesce(r.spelling, '') AS spelling, count(*) AS row_count, coalesce(sum(unit_sales), 0)::BIGINT AS unit_sales,
       count(DISTINCT acct_id) AS account_count, min(date) AS first_date, max(date) AS last_date
FROM trimmed_records r
ANTI JOIN product_aliases a ON a.spelling = r.spelling
GROUP BY 1
