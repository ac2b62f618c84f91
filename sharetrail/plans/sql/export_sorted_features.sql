-- uses: account_features
SELECT *, row_number() OVER (PARTITION BY acct_id ORDER BY date)::INT AS line_in_account FROM account_features
