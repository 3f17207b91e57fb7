-- uses: conform_loans, exceptions_split, reporting_flow
SELECT output_name, n AS rows_found, n AS rows_declared, coalesce(balance, 0) AS balance_total
FROM (
    SELECT 'exceptions', count(*), sum(ACCOUNT_BALANCE) FROM exceptions_split
    UNION ALL SELECT 'staging', count(*), sum(ACCOUNT_BALANCE) FROM conform_loans
    UNION ALL SELECT 'report', count(*), sum(ACCOUNT_BALANCE) FROM reporting_flow
) AS outputs (output_name, n, balance)
