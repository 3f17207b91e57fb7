-- uses: report_records, account_snapshots
WITH due AS (
    SELECT ACCOUNT_NUMBER, true AS is_due
    FROM account_snapshots
    QUALIFY row_number() OVER (PARTITION BY ACCOUNT_NUMBER ORDER BY INFORMATION_DATE DESC) = 1
        AND loan_state = 'closed'
        AND CLOSED_DATE < DATE '2024-07-01' AND CLOSED_DATE <> DATE '1900-01-01'
        AND ltrim(ACCOUNT_NUMBER, '0') NOT IN ('', '99999999999')
)
SELECT INFORMATION_DATE,
       count(*) AS rows_before,
       count(is_due) AS rows_purged,
       count(DISTINCT ACCOUNT_NUMBER) FILTER (is_due) AS accounts_purged,
       count(*) - count(is_due) AS rows_after,
       coalesce(sum(ACCOUNT_BALANCE) FILTER (is_due), 0) AS balance_purged,
       coalesce(sum(ACCOUNT_BALANCE) FILTER (is_due IS NULL), 0) AS balance_after
FROM report_records
LEFT JOIN due USING (ACCOUNT_NUMBER)
GROUP BY ALL
