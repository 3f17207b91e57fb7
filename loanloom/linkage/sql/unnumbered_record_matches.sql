-- uses: accepted_records
WITH loans AS (
    SELECT *, coalesce(ltrim(ACCOUNT_NUMBER, '0') NOT IN ('', '99999999999'), false) AS numbered
    FROM accepted_records
)
SELECT u.record_id, u.ACCOUNT_NUMBER, u.INFORMATION_DATE,
       count(DISTINCT n.ACCOUNT_NUMBER) AS candidates,
       if(candidates = 1, min(n.ACCOUNT_NUMBER), NULL) AS suggested_account
FROM loans u
LEFT JOIN loans n
       ON n.numbered AND n.CIF_CUSTOMER_KEY = u.CIF_CUSTOMER_KEY
      AND n.OPEN_DATE = u.OPEN_DATE AND n.EXPIRY_DATE = u.EXPIRY_DATE
WHERE NOT u.numbered
GROUP BY u.record_id, u.ACCOUNT_NUMBER, u.INFORMATION_DATE
