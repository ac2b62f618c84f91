-- uses: market_share
SELECT acct_id, date, s.market_share,
       CASE WHEN count(s.market_share) OVER quarter = 3 THEN avg(s.market_share) OVER quarter END AS mean_share,
       CASE WHEN count(*) OVER quarter = 3
            THEN sum(unit_sales) OVER quarter / nullif(sum(all_product_unit_sales) OVER quarter, 0) END AS pooled_share
FROM market_share s
WINDOW quarter AS (PARTITION BY acct_id ORDER BY date ROWS 2 PRECEDING)
