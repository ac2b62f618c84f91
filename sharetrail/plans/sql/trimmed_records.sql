SELECT *, regexp_replace(product_name, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS spelling
FROM sale_records
