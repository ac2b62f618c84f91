-- uses: crm_fields
SELECT file_path,
       fields[list_position(header, 'acct_id')] AS acct_id,
       fields[list_position(header, 'event_type')] AS event_type,
       fields[list_position(header, 'date')] AS date
FROM crm_fields
