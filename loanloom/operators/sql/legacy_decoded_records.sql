-- Every legacy record with each combination of its matches in the four legacy lookups.
-- uses: legacy_records
SELECT r.*,
       nullif(s.account_status_code, '') AS account_status_code,
       nullif(t.source_account_type, '') AS source_account_type,
       nullif(d.account_status_desc, '') AS account_status_desc,
       nullif(p.product_code, '') AS product_code
FROM legacy_records r
LEFT JOIN legacy_account_status_lookup s ON s.if_account_status_code = r.SOURCE_ACCOUNT_STATUS_CODE
LEFT JOIN legacy_type_lookup t ON t.if_account_type_code_source = r.SOURCE_ACCOUNT_TYPE_CODE
LEFT JOIN legacy_source_status_lookup d
       ON nullif(d.if_account_status_code, '') = s.account_status_code
LEFT JOIN legacy_product_lookup p
       ON p.actpd121 = r.SOURCE_ACCOUNT_TYPE_CODE
      AND nullif(p.fintd121, '') = r.FINANCE_TYPE
      AND nullif(p.flind121, '') = r.FLEXI_LOAN_FLAG
