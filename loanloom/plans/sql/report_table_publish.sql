-- uses: reporting_flow
SELECT INFORMATION_DATE,
       count(*) AS row_count,
       count(DISTINCT ACCOUNT_NUMBER) AS accounts,
       coalesce(sum(ACCOUNT_BALANCE), 0) AS balance_total
FROM reporting_flow
GROUP BY ALL
