-- The rows of the four current lookups in one shape, with finance types read as numbers.
SELECT lookup_name,
       nullif(code, '') AS code,
       try_cast(regexp_extract(finance, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER)
           AS finance,
       nullif(product, '') AS product,
       nullif(payload, '') AS payload
FROM (
    SELECT 'account_status_lookup', source_account_status_code, NULL, NULL, account_status_code
    FROM account_status_lookup
    UNION ALL
    SELECT 'source_account_type_lookup', source_account_type_code, finance_type, NULL,
           source_account_type
    FROM source_account_type_lookup
    UNION ALL
    SELECT 'source_account_status_lookup', source_account_status_code, NULL, NULL,
           source_account_status
    FROM source_account_status_lookup
    UNION ALL
    SELECT 'product_code_lookup', source_account_type_code, fintd121, product_code, product_sub_code
    FROM product_code_lookup
) AS entries (lookup_name, code, finance, product, payload)
