-- uses: conformed_records, lookup_entries
SELECT record_id, SOURCE_ACCOUNT_TYPE_CODE, FINANCE_TYPE, PRODUCT_CODE, payload AS product_sub_code
FROM conformed_records
LEFT JOIN lookup_entries
       ON lookup_name = 'product_code_lookup'
      AND code = SOURCE_ACCOUNT_TYPE_CODE AND finance = FINANCE_TYPE AND product = PRODUCT_CODE
