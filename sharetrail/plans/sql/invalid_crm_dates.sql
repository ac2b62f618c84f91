-- uses: parsed_event_dates
SELECT coalesce(date_text, '') AS date_text, fault AS reason, count(*) AS row_count,
       count(DISTINCT acct_id) AS account_count
FROM parsed_event_dates
WHERE fault IS NOT NULL
GROUP BY 1, 2
