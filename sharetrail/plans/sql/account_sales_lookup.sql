-- uses: clean_sales, main_buyer
SELECT * FROM clean_sales SEMI JOIN main_buyer USING (acct_id)
