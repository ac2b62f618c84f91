SELECT acct_id, date_trunc('month', day)::DATE AS date, count(*) AS sum_rival_events
FROM (
    SELECT acct_id, TRY_CAST(date AS DATE) AS day
    FROM rival_events
    WHERE regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') AND date NOT LIKE '0000%'
)
WHERE acct_id IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
