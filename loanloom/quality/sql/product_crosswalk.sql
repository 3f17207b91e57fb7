-- uses: legacy_records, lookup_entries
SELECT nullif(l.product_code, '') AS legacy_product,
       p.payload AS current_product,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY legacy_product) AS share
FROM legacy_records r
LEFT JOIN legacy_product_lookup l
       ON l.actpd121 = r.SOURCE_ACCOUNT_TYPE_CODE
      AND nullif(l.fintd121, '') = r.FINANCE_TYPE
      AND nullif(l.flind121, '') = r.FLEXI_LOAN_FLAG
LEFT JOIN lookup_entries p
       ON p.lookup_name = 'product_code_lookup' AND p.product = 'LOAN'
      AND p.code = r.SOURCE_ACCOUNT_TYPE_CODE
      AND p.finance = coalesce(try_cast(
              regexp_extract(r.FINANCE_TYPE, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
              AS INTEGER), 0)
GROUP BY legacy_product, current_product
