-- uses: snapshots_with_next
SELECT *, accounts / sum(accounts) OVER (PARTITION BY INFORMATION_DATE, from_status) AS share
FROM (
    SELECT INFORMATION_DATE,
           coalesce(SOURCE_ACCOUNT_STATUS_CODE, 'unknown') AS from_status,
           if(next_state IS NULL, 'gone', coalesce(next_status, 'unknown')) AS to_status,
           count(*) AS accounts,
           coalesce(sum(ACCOUNT_BALANCE), 0) AS balance_total
    FROM snapshots_with_next
    WHERE next_date IS NOT NULL
    GROUP BY ALL
)
