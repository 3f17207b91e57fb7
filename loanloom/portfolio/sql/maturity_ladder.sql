-- uses: account_snapshots
SELECT INFORMATION_DATE, FINANCE_TYPE,
       count(*) AS loans,
       coalesce(sum(ACCOUNT_BALANCE) FILTER (days < 0), 0) AS past_expiry,
       coalesce(sum(ACCOUNT_BALANCE) FILTER (days BETWEEN 0 AND 90), 0) AS within_quarter,
       coalesce(sum(ACCOUNT_BALANCE) FILTER (days BETWEEN 91 AND 365), 0) AS within_year,
       coalesce(sum(ACCOUNT_BALANCE) FILTER (days BETWEEN 366 AND 1825), 0) AS within_five_years,
       coalesce(sum(ACCOUNT_BALANCE) FILTER (days > 1825), 0) AS later,
       coalesce(sum(ACCOUNT_BALANCE) FILTER (days IS NULL), 0) AS undated
FROM (
    SELECT *, CASE WHEN year(EXPIRY_DATE) <> 9999 THEN EXPIRY_DATE - INFORMATION_DATE END AS days
    FROM account_snapshots
    WHERE loan_state = 'live'
)
GROUP BY ALL
