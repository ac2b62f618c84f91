-- uses: well_formed_files
SELECT file_path, field_name,
       CASE WHEN json_kind = 'NULL' THEN NULL
            WHEN json_kind = 'BOOLEAN' THEN 'boolean'
            WHEN json_kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(text AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN text LIKE '0000%' THEN 'text'
            WHEN strftime(TRY_CAST(text AS DATE), '%Y-%m-%d') = text AND length(text) = 10 THEN 'date'
            WHEN strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text AND length(text) = 19
                THEN 'timestamp'
            ELSE 'text' END AS kind
FROM (
    SELECT file_path, field_name, json_type(r, pointer) AS json_kind, r ->> pointer AS text
    FROM (
        SELECT *, '/' || replace(replace(field_name, '~', '~0'), '/', '~1') AS pointer
        FROM (
            SELECT *, unnest(list_distinct(json_keys(r))) AS field_name
            FROM (SELECT file_path, unnest(records) AS r FROM well_formed_files)
        )
    )
)
