-- uses: sales_payloads
SELECT file_path, json_extract(payload, '$[*]') AS records
FROM (SELECT file_path, CASE WHEN json_valid(payload) THEN payload END AS payload FROM sales_payloads)
WHERE json_type(payload) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(payload, '$[*]'))
