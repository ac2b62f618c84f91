-- uses: account_features, allergy_rates
SELECT acct_id, date, unit_sales, sum_events, area_id, allergy_rate, mean_temp_c, mean_rain_mm,
       CASE WHEN allergy_rate IS NOT NULL THEN 'survey'
            WHEN mean_temp_c IS NOT NULL OR mean_rain_mm IS NOT NULL THEN 'weather'
            ELSE 'none' END AS basis
FROM account_features
LEFT JOIN account_areas USING (acct_id)
LEFT JOIN allergy_rates USING (area_id, date)
LEFT JOIN (
    SELECT area_id, date_trunc('month', reported_on)::DATE AS date, avg(temp_c) AS mean_temp_c,
           avg(rain_mm) AS mean_rain_mm
    FROM weather_reports
    GROUP BY ALL
) USING (area_id, date)
