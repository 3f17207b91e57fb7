-- uses: snapshots_with_next
WITH behind AS (
    SELECT *,
           batch_no - row_number() OVER (PARTITION BY ACCOUNT_NUMBER ORDER BY batch_no) AS spell,
           CASE WHEN next_date IS NULL THEN 'ongoing'
                WHEN next_state = 'closed' THEN 'closed'
                WHEN next_state = 'live' AND next_due <= 0 THEN 'cured'
                ELSE 'unknown'
           END AS ending
    FROM snapshots_with_next
    WHERE loan_state = 'live' AND BALANCE_DUE > 0
)
SELECT ACCOUNT_NUMBER,
       min(INFORMATION_DATE) AS first_date,
       max(INFORMATION_DATE) AS last_date,
       count(*) AS batches,
       max(BALANCE_DUE)::DECIMAL(38, 2) AS peak_due,
       arg_max(ending, INFORMATION_DATE) AS outcome
FROM behind
GROUP BY ACCOUNT_NUMBER, spell
