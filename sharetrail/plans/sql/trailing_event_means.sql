-- uses: contact_activity
SELECT acct_id, date, sum_events, lagged_sum_events FROM contact_activity
