-- uses: conformed_records
SELECT record_id,
       lag(record_id) OVER publication AS replaced_record_id,
       ACCOUNT_NUMBER, INFORMATION_DATE,
       (published_at::DATE - lag(published_at::DATE) OVER publication)::INTEGER AS days_later,
       (ACCOUNT_BALANCE - lag(ACCOUNT_BALANCE) OVER publication)::DECIMAL(38, 2) AS balance_change,
       SOURCE_ACCOUNT_STATUS_CODE IS DISTINCT FROM lag(SOURCE_ACCOUNT_STATUS_CODE) OVER publication
           AS status_changed
FROM (SELECT DISTINCT * FROM conformed_records WHERE ACCOUNT_NUMBER IS NOT NULL)
WINDOW publication AS (PARTITION BY ACCOUNT_NUMBER, INFORMATION_DATE
                       ORDER BY published_at, record_id)
QUALIFY replaced_record_id IS NOT NULL
