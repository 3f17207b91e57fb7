-- uses: snapshots_with_next
SELECT INFORMATION_DATE, FINANCE_TYPE,
       count(*) AS loans,
       sum(CAPITAL_OUSTANDING)::DECIMAL(38, 2) AS capital,
       count(*) FILTER (settled) AS settled_loans,
       coalesce(sum(CAPITAL_OUSTANDING) FILTER (settled), 0)::DECIMAL(38, 2) AS settled_capital,
       settled_capital / capital AS settled_share
FROM (
    SELECT *, next_state = 'closed' AND year(EXPIRY_DATE) <> 9999 AND EXPIRY_DATE - next_date > 31
                  AS settled
    FROM snapshots_with_next
    WHERE loan_state = 'live' AND CAPITAL_OUSTANDING > 0 AND next_state <> 'other'
)
GROUP BY INFORMATION_DATE, FINANCE_TYPE
