-- uses: account_snapshots
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY ACCOUNT_NUMBER ORDER BY INFORMATION_DATE)
           - row_number() OVER (
               PARTITION BY ACCOUNT_NUMBER, SOURCE_ACCOUNT_STATUS_CODE, CIF_CUSTOMER_KEY, SITE_CODE
               ORDER BY INFORMATION_DATE) AS run
    FROM account_snapshots
),
runs AS (
    SELECT ACCOUNT_NUMBER, SOURCE_ACCOUNT_STATUS_CODE, CIF_CUSTOMER_KEY, SITE_CODE, run,
           min(INFORMATION_DATE) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT ACCOUNT_NUMBER,
       (row_number() OVER history)::INTEGER AS version_no,
       SOURCE_ACCOUNT_STATUS_CODE, CIF_CUSTOMER_KEY, SITE_CODE, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM runs
WINDOW history AS (PARTITION BY ACCOUNT_NUMBER ORDER BY valid_from)
