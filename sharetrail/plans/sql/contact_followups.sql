-- uses: focus_sales, contacts
SELECT c.acct_id, contact_date, event_count, coalesce(sum(s.sales), 0)::BIGINT AS sale_count,
       coalesce(sum(s.units), 0)::BIGINT AS unit_sales, min(s.earliest) AS first_sale_at
FROM (SELECT acct_id, date AS contact_date, count(*) AS event_count FROM contacts GROUP BY ALL) c
LEFT JOIN (
    SELECT acct_id, created_at::DATE AS day, count(*) AS sales, sum(unit_sales) AS units, min(created_at) AS earliest
    FROM focus_sales
    GROUP BY ALL
) s ON s.acct_id = c.acct_id AND s.day BETWEEN contact_date AND contact_date + 29
GROUP BY c.acct_id, contact_date, event_count
