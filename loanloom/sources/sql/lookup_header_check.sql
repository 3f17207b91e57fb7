-- uses: lookup_file_fields, lookup_file_columns
WITH header_names AS (
    SELECT file_id, lower(value) AS name, count(*) AS times
    FROM lookup_file_fields WHERE line_no = 1 GROUP BY ALL
),
counted AS (
    SELECT file_id, lookup_name,
           (SELECT coalesce(sum(times), 0) FROM header_names h WHERE h.file_id = f.file_id)::INTEGER
               AS column_count,
           (SELECT count(*) FROM lookup_file_columns c
            WHERE c.lookup_name = f.lookup_name AND c.required
              AND NOT EXISTS (FROM header_names h WHERE h.file_id = f.file_id AND h.name = c.name)
           )::INTEGER AS missing,
           (SELECT count(h.name) FROM header_names h
            WHERE h.file_id = f.file_id
              AND (times > 1
                   OR NOT EXISTS (FROM lookup_file_columns c
                                  WHERE c.lookup_name = f.lookup_name AND c.name = h.name)
                   AND h.name IN (
                       'finance_type', 'account_balance', 'account_number',
                       'source_account_status_code', 'source_account_type_code', 'closed_date',
                       'cif_customer_key', 'information_date', 'open_date', 'site_code',
                       'capital_oustanding', 'supplementry_capital_outstanding', 'balance_due',
                       'interest_oustanding', 'supplementary_interest_outstanding', 'expiry_date',
                       'pre_payment_amount', 'product_code', 'product_sub_status'))
           )::INTEGER AS clashing
    FROM lookup_files f
)
SELECT *,
       missing = 0 AND clashing = 0
           AND lookup_name IN (SELECT lookup_name FROM lookup_file_columns) AS usable
FROM counted
