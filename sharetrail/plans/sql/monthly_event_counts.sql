-- uses: contacts
SELECT acct_id, month AS date, count(*) AS sum_events FROM contacts GROUP BY acct_id, month
