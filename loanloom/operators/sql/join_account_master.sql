-- uses: conformed_records
SELECT record_id, ACCOUNT_NUMBER, INFORMATION_DATE, ACCOUNT_BALANCE,
       dm9_account_number IS NOT NULL AS in_master,
       dm9_status, dm9_status_date, dm9_prior_account, dm9_note
FROM conformed_records
LEFT JOIN account_master ON dm9_account_number = ACCOUNT_NUMBER
