WITH files AS (
    SELECT file_path,
           [
               [
                   nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                   FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
               ]
               FOR line IN regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')
           ] AS lines
    FROM crm_files
)
SELECT *
FROM (SELECT file_path, lines[1] AS header, unnest(lines[2:]) AS fields FROM files)
WHERE list_has_all(header, ['acct_id', 'event_type', 'date'])
