-- uses: depot_records, crm_records
WITH sale_records AS (SELECT * FROM depot_records), crm_events AS (SELECT * FROM crm_records)
SELECT * FROM ${account_features}
