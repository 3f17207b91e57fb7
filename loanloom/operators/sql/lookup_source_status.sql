-- uses: conformed_records, lookup_entries
SELECT record_id, SOURCE_ACCOUNT_STATUS_CODE, payload AS source_account_status
FROM conformed_records
LEFT JOIN lookup_entries
       ON lookup_name = 'source_account_status_lookup' AND code = SOURCE_ACCOUNT_STATUS_CODE
