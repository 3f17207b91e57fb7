-- uses: account_snapshots
WITH excepted AS (
    SELECT ACCOUNT_NUMBER,
           min(INFORMATION_DATE) AS first_date,
           max(INFORMATION_DATE) AS last_date,
           count(*) AS batches,
           arg_max(SOURCE_ACCOUNT_STATUS_CODE, INFORMATION_DATE) AS last_status
    FROM account_snapshots
    WHERE SOURCE_ACCOUNT_STATUS_CODE IN ('0', '2', '3', '4', '5', '6', '7', '8')
      AND OPEN_DATE = DATE '9999-01-01'
    GROUP BY ALL
),
followed AS (
    SELECT *,
           (SELECT min(INFORMATION_DATE) FROM account_snapshots s
            WHERE s.ACCOUNT_NUMBER = e.ACCOUNT_NUMBER
              AND INFORMATION_DATE > last_date AND loan_state <> 'other') AS resolved_on
    FROM excepted e
)
SELECT *,
       CASE WHEN resolved_on IS NOT NULL THEN 'resolved'
            WHEN last_date = (SELECT max(INFORMATION_DATE) FROM account_snapshots) THEN 'open'
            ELSE 'dropped'
       END AS outcome
FROM followed
