-- uses: parsed_event_dates
SELECT acct_id, event_type, date, date_trunc('month', date)::DATE AS month
FROM parsed_event_dates
WHERE acct_id IS NOT NULL AND date IS NOT NULL
