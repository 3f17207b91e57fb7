-- uses: accepted_records
WITH in_force AS (
    SELECT ACCOUNT_NUMBER, INFORMATION_DATE, dm9_status, dm9_status_date
    FROM (SELECT DISTINCT ACCOUNT_NUMBER, INFORMATION_DATE FROM accepted_records)
    JOIN account_master
      ON dm9_account_number = ACCOUNT_NUMBER AND dm9_status_date <= INFORMATION_DATE
    QUALIFY row_number() OVER (PARTITION BY ACCOUNT_NUMBER, INFORMATION_DATE
                               ORDER BY dm9_status_date DESC, dm9_status DESC NULLS LAST) = 1
)
SELECT record_id, ACCOUNT_NUMBER, INFORMATION_DATE, dm9_status, dm9_status_date
FROM accepted_records
LEFT JOIN in_force USING (ACCOUNT_NUMBER, INFORMATION_DATE)
