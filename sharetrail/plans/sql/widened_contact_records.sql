-- uses: load_crm_events
SELECT 'crm_files' AS batch, * REPLACE (date::VARCHAR AS date) FROM load_crm_events
UNION ALL BY NAME SELECT 'crm_events' AS batch, * FROM crm_events
UNION ALL BY NAME SELECT 'rival_events' AS batch, * FROM rival_events
