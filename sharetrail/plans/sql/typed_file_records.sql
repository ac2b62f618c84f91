-- uses: well_formed_files
SELECT file_path,
       CASE WHEN json_type(r, '$.acct_id') = 'VARCHAR' THEN r ->> '$.acct_id' END AS acct_id,
       CASE WHEN json_type(r, '$.product_name') = 'VARCHAR' THEN r ->> '$.product_name' END AS product_name,
       CASE WHEN strftime(TRY_CAST(day_text AS DATE), '%Y-%m-%d') = day_text AND day_text NOT LIKE '0000%'
            THEN TRY_CAST(day_text AS DATE) END AS date,
       CASE WHEN json_type(r, '$.unit_sales') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(r ->> '$.unit_sales' AS BIGINT) END AS unit_sales,
       CASE WHEN strftime(TRY_CAST(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_text
                 AND time_text NOT LIKE '0000%'
            THEN TRY_CAST(time_text AS TIMESTAMP) END AS created_at,
       CASE WHEN json_type(r, '$.channel') = 'VARCHAR' THEN r ->> '$.channel' END AS channel,
       day_text
FROM (
    SELECT *, r ->> '$.date' AS day_text, r ->> '$.created_at' AS time_text
    FROM (SELECT file_path, unnest(records) AS r FROM well_formed_files)
)
