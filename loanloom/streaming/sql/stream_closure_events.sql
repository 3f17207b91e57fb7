-- uses: account_snapshots
SELECT ACCOUNT_NUMBER, INFORMATION_DATE, CIF_CUSTOMER_KEY, SOURCE_ACCOUNT_STATUS_CODE, CLOSED_DATE,
       lag(INFORMATION_DATE) OVER history AS last_live_date,
       lag(ACCOUNT_BALANCE) OVER history AS last_live_balance
FROM account_snapshots
WHERE loan_state <> 'other'
WINDOW history AS (PARTITION BY ACCOUNT_NUMBER ORDER BY INFORMATION_DATE)
QUALIFY loan_state = 'closed' AND lag(loan_state) OVER history = 'live'
