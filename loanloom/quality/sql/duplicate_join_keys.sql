-- uses: lookup_entries
WITH keyed (table_name, key, payload) AS (
    SELECT 'account_master', [dm9_account_number],
           [dm9_status, dm9_status_date::VARCHAR, dm9_prior_account, dm9_note]
    FROM account_master
    UNION ALL
    SELECT lookup_name,
           CASE lookup_name WHEN 'product_code_lookup' THEN [code, finance::VARCHAR, product]
                            WHEN 'source_account_type_lookup' THEN [code, finance::VARCHAR]
                            ELSE [code] END,
           [payload]
    FROM lookup_entries
    UNION ALL
    SELECT 'legacy_account_status_lookup', [nullif(if_account_status_code, '')],
           [nullif(account_status_code, '')]
    FROM legacy_account_status_lookup
    UNION ALL
    SELECT 'legacy_type_lookup', [nullif(if_account_type_code_source, '')],
           [nullif(source_account_type, '')]
    FROM legacy_type_lookup
    UNION ALL
    SELECT 'legacy_source_status_lookup', [nullif(if_account_status_code, '')],
           [nullif(account_status_desc, '')]
    FROM legacy_source_status_lookup
    UNION ALL
    SELECT 'legacy_product_lookup',
           [nullif(actpd121, ''), nullif(fintd121, ''), nullif(flind121, '')],
           [nullif(product_code, '')]
    FROM legacy_product_lookup
)
SELECT table_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3,
       count(*) AS row_count, count(DISTINCT payload) AS payload_variants
FROM keyed
WHERE list_count(key) = len(key)
GROUP BY table_name, key
HAVING count(*) > 1
