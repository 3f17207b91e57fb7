-- uses: account_snapshots
WITH opened AS (
    SELECT *, date_trunc('quarter', OPEN_DATE)::DATE AS open_quarter
    FROM account_snapshots
    WHERE loan_state <> 'other' AND OPEN_DATE <= INFORMATION_DATE
),
standing AS (
    SELECT open_quarter, INFORMATION_DATE,
           count(*) FILTER (loan_state = 'live') AS live_loans,
           count(*) FILTER (loan_state = 'live' AND BALANCE_DUE > 0) AS arrears_loans,
           coalesce(sum(ACCOUNT_BALANCE) FILTER (loan_state = 'live'), 0) AS live_balance
    FROM opened
    GROUP BY ALL
)
SELECT *,
       (SELECT count(DISTINCT ACCOUNT_NUMBER) FROM opened o
        WHERE o.loan_state = 'closed' AND o.open_quarter = s.open_quarter
          AND o.INFORMATION_DATE <= s.INFORMATION_DATE) AS closed_to_date
FROM standing s
