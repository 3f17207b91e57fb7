-- uses: account_snapshots
WITH known AS (
    FROM (
        SELECT ACCOUNT_NUMBER, INFORMATION_DATE, record_id, SOURCE_ACCOUNT_TYPE_CODE,
               OPEN_DATE::VARCHAR AS OPEN_DATE, nullif(FINANCE_TYPE, 0)::VARCHAR AS FINANCE_TYPE
        FROM account_snapshots
        WHERE loan_state <> 'other'
    )
    UNPIVOT (new_value FOR field IN (OPEN_DATE, FINANCE_TYPE, SOURCE_ACCOUNT_TYPE_CODE))
)
SELECT ACCOUNT_NUMBER, INFORMATION_DATE, record_id, field,
       lag(new_value) OVER (PARTITION BY ACCOUNT_NUMBER, field ORDER BY INFORMATION_DATE)
           AS old_value,
       new_value
FROM known
QUALIFY old_value <> new_value
