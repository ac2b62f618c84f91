-- uses: sales, contacts, market_share, contact_activity
WITH months AS (
    SELECT 'sales' AS source, month AS date, count(*) AS record_count FROM sales GROUP BY month
    UNION ALL SELECT 'crm', month, count(*) FROM contacts GROUP BY month
), table_rows AS (
    SELECT 'sales' AS source, date, count(*) AS row_count FROM market_share GROUP BY date
    UNION ALL SELECT 'crm', date, count(*) FROM contact_activity GROUP BY date
), centres AS (
    SELECT source, min(date) AS centre
    FROM (
        FROM months
        QUALIFY 2 * sum(record_count) OVER (PARTITION BY source ORDER BY date)
            >= sum(record_count) OVER (PARTITION BY source)
    )
    GROUP BY source
), steps AS (
    SELECT *, CASE WHEN date > centre THEN lag(date) OVER in_order
                   WHEN date < centre THEN lead(date) OVER in_order END AS inward
    FROM months JOIN centres USING (source)
    WINDOW in_order AS (PARTITION BY source ORDER BY date)
), measured AS (
    SELECT source, date, record_count,
           (
               SELECT coalesce(max(abs(date_diff('month', o.date, o.inward)) - 1), 0)
               FROM steps o
               WHERE o.source = s.source AND o.date BETWEEN least(s.date, s.centre) AND greatest(s.date, s.centre)
           )::INTEGER AS gap_months,
           (
               SELECT coalesce(sum(row_count), 0)
               FROM table_rows t
               WHERE t.source = s.source AND t.date IS DISTINCT FROM s.inward
                 AND t.date BETWEEN least(s.date, s.inward) AND greatest(s.date, s.inward)
           )::BIGINT AS row_cost
    FROM steps s
)
SELECT source, date, record_count, gap_months, gap_months >= 12 AS outlying, row_cost FROM measured
