-- uses: account_snapshots
WITH owed AS (
    SELECT INFORMATION_DATE, SITE_CODE, CIF_CUSTOMER_KEY, sum(ACCOUNT_BALANCE) AS balance_total
    FROM account_snapshots
    WHERE loan_state = 'live' AND CIF_CUSTOMER_KEY IS NOT NULL AND ACCOUNT_BALANCE IS NOT NULL
    GROUP BY ALL
)
SELECT INFORMATION_DATE, SITE_CODE,
       (row_number() OVER (site ORDER BY balance_total DESC, CIF_CUSTOMER_KEY))::INTEGER AS place,
       CIF_CUSTOMER_KEY, balance_total,
       sum(balance_total) OVER site AS site_total
FROM owed
WINDOW site AS (PARTITION BY INFORMATION_DATE, SITE_CODE)
QUALIFY place <= 10
