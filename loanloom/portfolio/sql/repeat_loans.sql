-- uses: account_snapshots
WITH loans AS (
    SELECT ACCOUNT_NUMBER, CIF_CUSTOMER_KEY, OPEN_DATE, CLOSED_DATE
    FROM account_snapshots
    WHERE loan_state <> 'other'
    QUALIFY INFORMATION_DATE = max(INFORMATION_DATE) OVER (PARTITION BY ACCOUNT_NUMBER)
)
SELECT c.ACCOUNT_NUMBER, c.CIF_CUSTOMER_KEY, c.CLOSED_DATE,
       count(f.ACCOUNT_NUMBER) AS followers,
       first(f.ACCOUNT_NUMBER ORDER BY f.OPEN_DATE, f.ACCOUNT_NUMBER) AS next_account,
       min(f.OPEN_DATE - c.CLOSED_DATE)::INTEGER AS gap_days
FROM loans c
LEFT JOIN loans f
       ON f.CIF_CUSTOMER_KEY = c.CIF_CUSTOMER_KEY
      AND f.ACCOUNT_NUMBER <> c.ACCOUNT_NUMBER
      AND f.OPEN_DATE BETWEEN c.CLOSED_DATE AND c.CLOSED_DATE + 90
WHERE c.CLOSED_DATE IS NOT NULL AND c.CIF_CUSTOMER_KEY IS NOT NULL
GROUP BY c.ACCOUNT_NUMBER, c.CIF_CUSTOMER_KEY, c.CLOSED_DATE
