-- uses: conformed_records, master_asof_join, decoded_records
WITH agreed AS (
    SELECT record_id,
           if(count(DISTINCT account_status_code) = 1, max(account_status_code), NULL)
               AS account_status_code,
           if(count(DISTINCT source_account_type) = 1, max(source_account_type), NULL)
               AS source_account_type,
           if(count(DISTINCT source_account_status) = 1, max(source_account_status), NULL)
               AS source_account_status,
           if(count(DISTINCT product_sub_code) = 1, max(product_sub_code), NULL) AS product_sub_code
    FROM decoded_records
    GROUP BY record_id
), marked AS (
    SELECT DISTINCT *, coalesce(ltrim(ACCOUNT_NUMBER, '0') IN ('', '99999999999'), true) AS no_loan
    FROM conformed_records
), loans AS (
    FROM marked
    QUALIFY route = 'accepted' AND (no_loan OR 1 = row_number() OVER (
        PARTITION BY ACCOUNT_NUMBER, INFORMATION_DATE ORDER BY published_at DESC, record_id DESC))
)
SELECT loans.* EXCLUDE (record_id, published_at, route, no_loan),
       if(no_loan, NULL, dm9_status) AS dm9_status,
       if(no_loan, NULL, dm9_status_date) AS dm9_status_date,
       no_loan AS unidentified,
       agreed.* EXCLUDE (record_id),
       'SRC' AS SOURCE_CODE
FROM loans
JOIN (SELECT DISTINCT record_id, dm9_status, dm9_status_date FROM master_asof_join)
    USING (record_id)
JOIN agreed USING (record_id)
