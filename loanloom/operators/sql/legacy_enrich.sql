-- uses: legacy_decoded_records
SELECT record_id, SOURCE_ACCOUNT_STATUS_CODE, SOURCE_ACCOUNT_TYPE_CODE, FINANCE_TYPE,
       FLEXI_LOAN_FLAG, account_status_code, source_account_type, account_status_desc, product_code
FROM legacy_decoded_records
