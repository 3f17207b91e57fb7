-- uses: conformed_records, lookup_entries
SELECT record_id, SOURCE_ACCOUNT_STATUS_CODE, payload AS account_status_code
FROM conformed_records
LEFT JOIN lookup_entries
       ON lookup_name = 'account_status_lookup' AND code = SOURCE_ACCOUNT_STATUS_CODE
