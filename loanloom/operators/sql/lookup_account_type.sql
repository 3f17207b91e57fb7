-- uses: conformed_records, lookup_entries
SELECT record_id, SOURCE_ACCOUNT_TYPE_CODE, FINANCE_TYPE, payload AS source_account_type
FROM conformed_records
LEFT JOIN lookup_entries
       ON lookup_name = 'source_account_type_lookup'
      AND code = SOURCE_ACCOUNT_TYPE_CODE AND finance = FINANCE_TYPE
