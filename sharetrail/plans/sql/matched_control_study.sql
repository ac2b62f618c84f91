-- uses: market_calendar, focus_months, monthly_event_counts
WITH studied AS (
    SELECT acct_id, date, area_id, sum_events,
           coalesce(sum(unit_sales) OVER earlier, 0)::BIGINT AS units_before,
           coalesce(sum(unit_sales) OVER later, 0)::BIGINT AS units_after,
           count(sum_events) OVER later = 0 AS is_control
    FROM account_areas
    CROSS JOIN market_calendar
    LEFT JOIN focus_months USING (acct_id, date)
    LEFT JOIN monthly_event_counts USING (acct_id, date)
    WHERE area_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY acct_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY acct_id ORDER BY date ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER earlier = 3 AND count(*) OVER later = 3 AND count(sum_events) OVER earlier = 0
), matches AS (
    SELECT c.*, abs(m.units_before - c.units_before) AS distance, m.units_after - m.units_before AS change
    FROM studied c
    LEFT JOIN studied m ON m.is_control AND m.area_id = c.area_id AND m.date = c.date
    WHERE c.sum_events > 0
    QUALIFY rank() OVER (PARTITION BY c.acct_id, c.date ORDER BY distance) = 1
)
SELECT acct_id, date, area_id, units_before, units_after, count(change) AS control_count,
       min(distance) AS match_distance, units_after - units_before - avg(change) AS effect
FROM matches
GROUP BY acct_id, date, area_id, units_before, units_after
