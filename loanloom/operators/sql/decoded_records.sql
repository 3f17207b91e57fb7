-- Every conformed record with each combination of its matches in the four lookups.
-- uses: conformed_records, lookup_entries
SELECT r.*,
       s.payload AS account_status_code,
       t.payload AS source_account_type,
       d.payload AS source_account_status,
       p.payload AS product_sub_code
FROM conformed_records r
LEFT JOIN lookup_entries s
       ON s.lookup_name = 'account_status_lookup' AND s.code = r.SOURCE_ACCOUNT_STATUS_CODE
LEFT JOIN lookup_entries t
       ON t.lookup_name = 'source_account_type_lookup'
      AND t.code = r.SOURCE_ACCOUNT_TYPE_CODE AND t.finance = r.FINANCE_TYPE
LEFT JOIN lookup_entries d
       ON d.lookup_name = 'source_account_status_lookup' AND d.code = r.SOURCE_ACCOUNT_STATUS_CODE
LEFT JOIN lookup_entries p
       ON p.lookup_name = 'product_code_lookup' AND p.product = 'LOAN'
      AND p.code = r.SOURCE_ACCOUNT_TYPE_CODE AND p.finance = r.FINANCE_TYPE
