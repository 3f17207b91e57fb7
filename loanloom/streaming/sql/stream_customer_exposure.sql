-- uses: account_snapshots
SELECT CIF_CUSTOMER_KEY,
       count(*) AS loans,
       coalesce(sum(ACCOUNT_BALANCE), 0) AS balance_total,
       max(INFORMATION_DATE) AS as_of
FROM (FROM account_snapshots
      QUALIFY INFORMATION_DATE = max(INFORMATION_DATE) OVER (PARTITION BY ACCOUNT_NUMBER))
WHERE loan_state = 'live' AND CIF_CUSTOMER_KEY IS NOT NULL
GROUP BY ALL
