-- uses: account_snapshots
WITH running AS (
    SELECT INFORMATION_DATE, ACCOUNT_NUMBER, record_id, ACCOUNT_BALANCE,
           sum(ACCOUNT_BALANCE) OVER (PARTITION BY INFORMATION_DATE ORDER BY ACCOUNT_NUMBER)
               AS running_total,
           sum(ACCOUNT_BALANCE) OVER (PARTITION BY INFORMATION_DATE) AS total
    FROM account_snapshots
    WHERE loan_state = 'live' AND ACCOUNT_BALANCE > 0
)
SELECT * EXCLUDE (total),
       len(list_filter(range(1, 101), lambda k:
           (2 * k - 1) * total > 200 * (running_total - ACCOUNT_BALANCE)
           AND (2 * k - 1) * total <= 200 * running_total))::INTEGER AS hits
FROM running
WHERE hits > 0
