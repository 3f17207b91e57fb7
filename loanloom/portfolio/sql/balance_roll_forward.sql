-- uses: account_snapshots, batch_calendar
WITH live AS (
    SELECT ACCOUNT_NUMBER, INFORMATION_DATE, next_date, coalesce(ACCOUNT_BALANCE, 0) AS balance
    FROM account_snapshots JOIN batch_calendar USING (INFORMATION_DATE)
    WHERE loan_state = 'live'
),
moves AS (
    SELECT coalesce(n.INFORMATION_DATE, o.next_date) AS INFORMATION_DATE,
           o.balance AS before, n.balance AS after
    FROM live o
    FULL JOIN live n ON n.ACCOUNT_NUMBER = o.ACCOUNT_NUMBER AND n.INFORMATION_DATE = o.next_date
)
SELECT INFORMATION_DATE, previous_date,
       coalesce(sum(before), 0) AS opening,
       coalesce(sum(after) FILTER (before IS NULL), 0) AS entered,
       coalesce(sum(after - before) FILTER (after > before), 0) AS increases,
       coalesce(sum(before - after) FILTER (after < before), 0) AS decreases,
       coalesce(sum(before) FILTER (after IS NULL), 0) AS exited,
       coalesce(sum(after), 0) AS closing
FROM batch_calendar
LEFT JOIN moves USING (INFORMATION_DATE)
WHERE previous_date IS NOT NULL
GROUP BY ALL
