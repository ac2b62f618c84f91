-- uses: depot_records, first_entries
SELECT r.* REPLACE (canonical AS product_name), r.product_name AS raw_name
FROM depot_records r
LEFT JOIN first_entries
    ON spelling = regexp_replace(r.product_name, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
