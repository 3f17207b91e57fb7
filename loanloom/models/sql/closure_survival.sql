-- uses: snapshots_with_next
SELECT *,
       product(1 - closures / at_risk) OVER (PARTITION BY FINANCE_TYPE ORDER BY months_on_book)
           AS survival
FROM (
    SELECT FINANCE_TYPE,
           date_diff('month', OPEN_DATE, INFORMATION_DATE)::INTEGER AS months_on_book,
           count(*) AS at_risk,
           count(*) FILTER (next_state = 'closed') AS closures
    FROM snapshots_with_next
    WHERE loan_state = 'live' AND OPEN_DATE <= INFORMATION_DATE AND next_state <> 'other'
    GROUP BY ALL
)
