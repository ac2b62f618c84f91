-- uses: crm_records
WITH crm_events AS (SELECT * FROM crm_records)
SELECT * FROM ${contact_activity}
