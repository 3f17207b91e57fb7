-- uses: conformed_records, reporting_flow
WITH staged AS (
    SELECT INFORMATION_DATE, ACCOUNT_BALANCE AS balance,
           if(route IN ('exception', 'accepted'), route, 'unrouted') AS stage
    FROM conformed_records
    UNION ALL
    SELECT INFORMATION_DATE, ACCOUNT_BALANCE, 'report' FROM reporting_flow
)
SELECT INFORMATION_DATE,
       count(*) FILTER (stage <> 'report') AS source_rows,
       count(*) FILTER (stage = 'exception') AS exception_rows,
       count(*) FILTER (stage = 'accepted') AS accepted_rows,
       count(*) FILTER (stage = 'unrouted') AS unrouted_rows,
       count(*) FILTER (stage = 'report') AS report_rows,
       coalesce(sum(balance) FILTER (stage <> 'report'), 0) AS source_balance,
       coalesce(sum(balance) FILTER (stage = 'exception'), 0) AS exception_balance,
       coalesce(sum(balance) FILTER (stage = 'accepted'), 0) AS accepted_balance,
       coalesce(sum(balance) FILTER (stage = 'unrouted'), 0) AS unrouted_balance,
       coalesce(sum(balance) FILTER (stage = 'report'), 0) AS report_balance,
       count(*) FILTER (stage <> 'report' AND balance IS NULL) AS null_balances
FROM staged
GROUP BY ALL
