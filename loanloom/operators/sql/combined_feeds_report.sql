-- uses: reporting_flow, text_extract_job, lookup_entries
SELECT * FROM reporting_flow
UNION ALL
SELECT r.* EXCLUDE (record_id, route),
       m.dm9_status, m.dm9_status_date, m.dm9_prior_account, m.dm9_note,
       s.payload, t.payload, d.payload, p.payload, 'TXT'
FROM text_extract_job r
LEFT JOIN account_master m ON m.dm9_account_number = r.ACCOUNT_NUMBER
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
WHERE r.route = 'accepted'
