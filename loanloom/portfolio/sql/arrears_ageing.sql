-- uses: snapshots_with_next, arrears_spells, batch_calendar
SELECT s.INFORMATION_DATE, s.FINANCE_TYPE,
       if(a.first_date IS NULL, 0, least(s.batch_no - c.batch_no + 1, 4))::INTEGER
           AS batches_behind,
       count(*) AS loans,
       coalesce(sum(s.ACCOUNT_BALANCE), 0) AS balance_total,
       coalesce(sum(s.BALANCE_DUE), 0)::DECIMAL(38, 2) AS due_total
FROM snapshots_with_next s
LEFT JOIN arrears_spells a
       ON a.ACCOUNT_NUMBER = s.ACCOUNT_NUMBER
      AND s.INFORMATION_DATE BETWEEN a.first_date AND a.last_date
LEFT JOIN batch_calendar c ON c.INFORMATION_DATE = a.first_date
WHERE s.loan_state = 'live'
GROUP BY ALL
