-- uses: crm_records
SELECT * FROM crm_records UNION ALL BY NAME SELECT * FROM crm_events
