-- uses: account_snapshots, batch_calendar, snapshots_with_next
WITH gaps AS (
    SELECT ACCOUNT_NUMBER, INFORMATION_DATE AS last_seen, ACCOUNT_BALANCE,
           (SELECT min(n.INFORMATION_DATE) FROM account_snapshots n
            WHERE n.ACCOUNT_NUMBER = s.ACCOUNT_NUMBER AND n.INFORMATION_DATE > s.INFORMATION_DATE)
               AS back_on
    FROM snapshots_with_next s
    WHERE loan_state = 'live' AND next_date IS NOT NULL AND next_state IS NULL
)
SELECT ACCOUNT_NUMBER, last_seen, back_on,
       (SELECT count(*) FROM batch_calendar
        WHERE INFORMATION_DATE > last_seen AND (back_on IS NULL OR INFORMATION_DATE < back_on)
       )::INTEGER AS batches_missed,
       ACCOUNT_BALANCE
FROM gaps
