-- Each snapshot with what its account shows on the next batch date, if anything.
-- uses: account_snapshots, batch_calendar
SELECT s.*, c.batch_no, c.next_date,
       n.loan_state AS next_state,
       n.SOURCE_ACCOUNT_STATUS_CODE AS next_status,
       n.BALANCE_DUE AS next_due,
       n.CAPITAL_OUSTANDING AS next_capital
FROM account_snapshots s
JOIN batch_calendar c USING (INFORMATION_DATE)
LEFT JOIN account_snapshots n
       ON n.ACCOUNT_NUMBER = s.ACCOUNT_NUMBER AND n.INFORMATION_DATE = c.next_date
