-- uses: focus_months
SELECT acct_id, date, unit_sales, row_number() OVER months::INT AS position,
       date_diff('month', lag(date) OVER months, date)::INT AS months_since
FROM focus_months
WINDOW months AS (PARTITION BY acct_id ORDER BY date)
