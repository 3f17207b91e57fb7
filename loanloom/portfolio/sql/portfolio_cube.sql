-- uses: reporting_flow
SELECT INFORMATION_DATE,
       grouping(SITE_CODE, account_status_code, product_sub_code)::INTEGER AS rolled_up,
       SITE_CODE, account_status_code, product_sub_code,
       count(*) AS row_count,
       count(DISTINCT ACCOUNT_NUMBER) AS accounts,
       coalesce(sum(ACCOUNT_BALANCE), 0) AS balance_total,
       coalesce(sum(BALANCE_DUE), 0)::DECIMAL(38, 2) AS due_total
FROM reporting_flow
GROUP BY INFORMATION_DATE, CUBE (SITE_CODE, account_status_code, product_sub_code)
