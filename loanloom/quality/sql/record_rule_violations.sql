-- uses: accepted_records
WITH tested AS (
    SELECT DISTINCT record_id, ACCOUNT_NUMBER, INFORMATION_DATE,
           ACCOUNT_NUMBER IS NULL OR ltrim(ACCOUNT_NUMBER, '0') = '' AS no_account_number,
           CIF_CUSTOMER_KEY IS NULL OR CIF_CUSTOMER_KEY LIKE '       %' AS no_customer_key,
           ACCOUNT_BALANCE IS NULL AS no_balance,
           SOURCE_ACCOUNT_STATUS_CODE IN ('10', '97', '98', '99') AND CLOSED_DATE IS NULL
               AS closed_without_date,
           CLOSED_DATE < OPEN_DATE AS closed_before_open,
           CLOSED_DATE > INFORMATION_DATE AS closed_after_batch,
           OPEN_DATE > INFORMATION_DATE AS opens_after_batch,
           EXPIRY_DATE < OPEN_DATE AS expires_before_open
    FROM accepted_records
)
SELECT record_id, rule, ACCOUNT_NUMBER, INFORMATION_DATE
FROM tested
UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (record_id, ACCOUNT_NUMBER, INFORMATION_DATE))))
WHERE broken
