-- uses: account_snapshots
SELECT * EXCLUDE (versions, loan_state),
       min(INFORMATION_DATE) OVER (PARTITION BY ACCOUNT_NUMBER) AS first_seen
FROM account_snapshots
QUALIFY INFORMATION_DATE = max(INFORMATION_DATE) OVER (PARTITION BY ACCOUNT_NUMBER)
