-- The report's rows with their publication stamps.
-- uses: decoded_records
SELECT r.* EXCLUDE (route, account_status_code, source_account_type, source_account_status,
                    product_sub_code),
       m.dm9_status, m.dm9_status_date, m.dm9_prior_account, m.dm9_note,
       r.account_status_code, r.source_account_type, r.source_account_status, r.product_sub_code,
       'SRC' AS SOURCE_CODE
FROM decoded_records r
LEFT JOIN account_master m ON m.dm9_account_number = r.ACCOUNT_NUMBER
WHERE r.route = 'accepted'
