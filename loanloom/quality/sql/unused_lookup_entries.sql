-- uses: conformed_records, lookup_entries
WITH entries AS (
    SELECT lookup_name,
           CASE lookup_name WHEN 'product_code_lookup' THEN [code, finance::VARCHAR, product]
                            WHEN 'source_account_type_lookup' THEN [code, finance::VARCHAR]
                            ELSE [code] END AS key
    FROM lookup_entries
),
carried AS (
    SELECT DISTINCT unnest([[SOURCE_ACCOUNT_STATUS_CODE],
                            [SOURCE_ACCOUNT_TYPE_CODE, FINANCE_TYPE::VARCHAR],
                            [SOURCE_ACCOUNT_TYPE_CODE, FINANCE_TYPE::VARCHAR, PRODUCT_CODE]]) AS key
    FROM conformed_records
)
SELECT lookup_name AS table_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3,
       if(list_count(key) = len(key), 'no_loans', 'unusable_key') AS reason,
       count(*) AS row_count
FROM entries
WHERE list_count(key) < len(key) OR NOT EXISTS (FROM carried WHERE carried.key = entries.key)
GROUP BY lookup_name, key
