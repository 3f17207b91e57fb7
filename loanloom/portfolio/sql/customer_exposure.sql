-- uses: account_snapshots
SELECT INFORMATION_DATE, CIF_CUSTOMER_KEY,
       count(*) AS loans,
       count(DISTINCT SITE_CODE) AS sites,
       coalesce(sum(ACCOUNT_BALANCE), 0) AS balance_total,
       coalesce(sum(BALANCE_DUE), 0)::DECIMAL(38, 2) AS due_total,
       first(ACCOUNT_NUMBER ORDER BY ACCOUNT_BALANCE DESC NULLS LAST, ACCOUNT_NUMBER)
           AS largest_account,
       min(OPEN_DATE) AS first_opened,
       min(EXPIRY_DATE) FILTER (EXPIRY_DATE >= INFORMATION_DATE) AS next_expiry
FROM account_snapshots
WHERE loan_state = 'live' AND CIF_CUSTOMER_KEY IS NOT NULL
GROUP BY INFORMATION_DATE, CIF_CUSTOMER_KEY
