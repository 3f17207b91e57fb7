-- uses: decoded_records
SELECT record_id, SOURCE_ACCOUNT_STATUS_CODE, SOURCE_ACCOUNT_TYPE_CODE, FINANCE_TYPE,
       account_status_code, source_account_type, source_account_status, product_sub_code
FROM decoded_records
