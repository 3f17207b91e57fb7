-- uses: customer_exposure
WITH ranked AS (
    SELECT INFORMATION_DATE, balance_total,
           row_number() OVER (batch ORDER BY balance_total DESC, CIF_CUSTOMER_KEY) AS r,
           count(*) OVER batch AS n,
           sum(balance_total) OVER (batch ORDER BY balance_total DESC, CIF_CUSTOMER_KEY) AS so_far,
           sum(balance_total) OVER batch AS total
    FROM customer_exposure
    WHERE balance_total > 0
    WINDOW batch AS (PARTITION BY INFORMATION_DATE)
)
SELECT INFORMATION_DATE,
       (1 + 10 * (r - 1) // n)::INTEGER AS decile,
       count(*) AS customers,
       sum(balance_total) AS exposure,
       min(balance_total) AS smallest,
       max(balance_total) AS largest,
       max(so_far)::DOUBLE / max(total)::DOUBLE AS cumulative_share
FROM ranked
GROUP BY ALL
