-- uses: trimmed_records, first_entries
SELECT a.entry_id, a.spelling, a.canonical,
       CASE WHEN a.entry_id = w.entry_id THEN if(count(r.spelling) > 0, 'used', 'unused')
            ELSE if(a.canonical = w.canonical, 'repeated', 'conflict') END AS status,
       count(r.spelling) AS row_count, max(r.date) AS last_date
FROM product_aliases a
JOIN first_entries w ON w.spelling = a.spelling
LEFT JOIN trimmed_records r ON r.spelling = if(a.entry_id = w.entry_id, a.spelling, NULL)
GROUP BY a.entry_id, a.spelling, a.canonical, w.entry_id, w.canonical
