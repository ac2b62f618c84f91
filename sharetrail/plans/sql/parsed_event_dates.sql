SELECT acct_id, event_type, date_text, date,
       CASE WHEN coalesce(date_text, '') = '' THEN 'missing'
            WHEN NOT well_formed THEN 'bad_format'
            WHEN date IS NULL THEN 'no_such_day' END AS fault
FROM (
    SELECT * EXCLUDE (date),
           CASE WHEN well_formed AND date_text NOT LIKE '0000%' THEN TRY_CAST(date_text AS DATE) END AS date
    FROM (
        SELECT *, date AS date_text, regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') AS well_formed FROM crm_events
    )
)
