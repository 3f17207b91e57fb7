-- uses: reporting_flow
SELECT count(*) AS row_count,
       sum(ACCOUNT_BALANCE) AS balance_total,
       '[' || row_count || ',' || coalesce(balance_total::VARCHAR, 'null') || ']' AS line
FROM reporting_flow
