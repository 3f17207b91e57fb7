-- uses: conformed_records, account_snapshots
WITH delivered AS (
    SELECT *,
           CASE WHEN route <> 'accepted' THEN 'other'
                WHEN SOURCE_ACCOUNT_STATUS_CODE IN ('10', '97', '98', '99') THEN 'closed'
                ELSE 'live'
           END AS loan_state
    FROM conformed_records
    WHERE published_at::DATE - INFORMATION_DATE <= 2
    QUALIFY row_number() OVER (PARTITION BY ACCOUNT_NUMBER, INFORMATION_DATE
                               ORDER BY published_at DESC, record_id DESC) = 1
)
SELECT INFORMATION_DATE,
       count(*) AS accounts,
       count(*) FILTER (d.record_id IS NULL) AS added_accounts,
       count(*) FILTER (d.record_id <> s.record_id) AS restated_accounts,
       count(*) FILTER (d.loan_state <> s.loan_state) AS changed_states,
       coalesce(sum(d.ACCOUNT_BALANCE) FILTER (d.loan_state = 'live'), 0) AS delivered_balance,
       coalesce(sum(s.ACCOUNT_BALANCE) FILTER (s.loan_state = 'live'), 0) AS final_balance
FROM account_snapshots s
LEFT JOIN delivered d USING (ACCOUNT_NUMBER, INFORMATION_DATE)
GROUP BY INFORMATION_DATE
