-- uses: focus_sales, contacts
SELECT acct_id, date, unit_sales, created_at, if(age <= 90, day, NULL) AS contact_date,
       if(age <= 90, kind, NULL) AS event_type, if(age <= 90, age, NULL)::INT AS days_since
FROM (
    SELECT s.*, c.day, c.kind, s.created_at::DATE - c.day AS age
    FROM focus_sales s
    ASOF LEFT JOIN (SELECT acct_id, date AS day, min(event_type) AS kind FROM contacts GROUP BY ALL) c
        ON c.acct_id = s.acct_id AND c.day <= s.created_at::DATE
)
