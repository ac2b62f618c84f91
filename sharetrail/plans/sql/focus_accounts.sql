-- uses: focus_sales
SELECT DISTINCT acct_id FROM focus_sales WHERE acct_id IS NOT NULL
