-- The columns that a file for each lookup has, and what each is loaded as.
SELECT *, loaded_as IS DISTINCT FROM 'payload' AS required
FROM (VALUES
    ('account_status_lookup', 'source_account_status_code', 'code'),
    ('account_status_lookup', 'source', NULL),
    ('account_status_lookup', 'account_status_code', 'payload'),
    ('source_account_type_lookup', 'source_account_type_code', 'code'),
    ('source_account_type_lookup', 'finance_type', 'finance_type'),
    ('source_account_type_lookup', 'source_account_type', 'payload'),
    ('source_account_status_lookup', 'source_account_status_code', 'code'),
    ('source_account_status_lookup', 'source_account_status', 'payload'),
    ('product_code_lookup', 'source_account_type_code', 'code'),
    ('product_code_lookup', 'fintd121', 'finance_type'),
    ('product_code_lookup', 'product_code', 'product_code'),
    ('product_code_lookup', 'product_sub_code', 'payload')
) AS known (lookup_name, name, loaded_as)
