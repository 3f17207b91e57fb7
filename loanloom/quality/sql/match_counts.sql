-- Each accepted row with the number of rows that it matches in the master and in each lookup.
-- uses: accepted_records, lookup_entries
SELECT *,
       (SELECT count(*) FROM account_master WHERE dm9_account_number = ACCOUNT_NUMBER)
           AS master_matches,
       (SELECT count(*) FROM lookup_entries
        WHERE lookup_name = 'account_status_lookup' AND code = SOURCE_ACCOUNT_STATUS_CODE)
           AS status_matches,
       (SELECT count(*) FROM lookup_entries
        WHERE lookup_name = 'source_account_type_lookup'
          AND code = SOURCE_ACCOUNT_TYPE_CODE AND finance = FINANCE_TYPE) AS type_matches,
       (SELECT count(*) FROM lookup_entries
        WHERE lookup_name = 'source_account_status_lookup' AND code = SOURCE_ACCOUNT_STATUS_CODE)
           AS source_status_matches,
       (SELECT count(*) FROM lookup_entries
        WHERE lookup_name = 'product_code_lookup' AND product = 'LOAN'
          AND code = SOURCE_ACCOUNT_TYPE_CODE AND finance = FINANCE_TYPE) AS product_matches
FROM accepted_records
