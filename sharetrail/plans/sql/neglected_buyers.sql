-- uses: focus_months, contacts
SELECT f.acct_id, f.date, f.unit_sales, max(c.latest) AS last_contact_date
FROM focus_months f
LEFT JOIN (SELECT acct_id, month, max(date) AS latest FROM contacts GROUP BY ALL) c
    ON c.acct_id = f.acct_id AND c.month <= f.date
WHERE f.unit_sales > 0
GROUP BY f.acct_id, f.date, f.unit_sales
HAVING count(*) FILTER (c.month >= f.date - INTERVAL 2 MONTH) = 0
