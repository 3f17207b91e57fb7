-- uses: conformed_records
SELECT * EXCLUDE (published_at, route),
       count(*) OVER (PARTITION BY ACCOUNT_NUMBER, INFORMATION_DATE) AS versions,
       CASE WHEN route <> 'accepted' THEN 'other'
            WHEN SOURCE_ACCOUNT_STATUS_CODE IN ('10', '97', '98', '99') THEN 'closed'
            ELSE 'live'
       END AS loan_state
FROM (SELECT DISTINCT * FROM conformed_records WHERE ACCOUNT_NUMBER IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY ACCOUNT_NUMBER, INFORMATION_DATE
                           ORDER BY published_at DESC, record_id DESC) = 1
