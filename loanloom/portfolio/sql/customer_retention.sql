-- uses: customer_exposure, batch_calendar
WITH visits AS (
    SELECT INFORMATION_DATE, CIF_CUSTOMER_KEY AS customer,
           lag(INFORMATION_DATE) OVER (PARTITION BY CIF_CUSTOMER_KEY ORDER BY INFORMATION_DATE)
               AS last_active
    FROM customer_exposure
),
counts AS (
    SELECT INFORMATION_DATE,
           count(customer) AS active,
           count(customer) FILTER (last_active IS NULL) AS first_time,
           count(customer) FILTER (last_active = previous_date) AS retained,
           count(customer) FILTER (last_active < previous_date) AS returned
    FROM batch_calendar LEFT JOIN visits USING (INFORMATION_DATE)
    GROUP BY ALL
)
SELECT *, lag(active, 1, 0) OVER (ORDER BY INFORMATION_DATE) - retained AS lost FROM counts
