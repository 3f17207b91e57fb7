-- uses: conformed_records
WITH batches AS (
    SELECT INFORMATION_DATE,
           count(*)::DOUBLE AS row_count,
           coalesce(sum(ACCOUNT_BALANCE) FILTER (route = 'accepted'), 0)::DOUBLE AS balance,
           avg((route = 'exception')::INTEGER) AS exceptions,
           avg((route NOT IN ('exception', 'accepted'))::INTEGER) AS unrouted,
           avg((ACCOUNT_NUMBER IS NULL)::INTEGER) AS no_account,
           avg((ACCOUNT_BALANCE IS NULL)::INTEGER) AS no_balance,
           avg((published_at::DATE - INFORMATION_DATE > 2)::INTEGER) AS late
    FROM conformed_records
    GROUP BY ALL
), checks AS (
    SELECT INFORMATION_DATE,
           lag(INFORMATION_DATE) OVER earlier IS NULL AS is_first,
           unnest(['row_change', 'balance_change', 'exception_share', 'unrouted_share',
                   'no_account_share', 'no_balance_share', 'late_share']) AS check_name,
           unnest([abs(row_count - lag(row_count) OVER earlier) / lag(row_count) OVER earlier,
                   if(balance = lag(balance) OVER earlier, 0,
                      abs((balance - lag(balance) OVER earlier)
                          / nullif(lag(balance) OVER earlier, 0))),
                   exceptions, unrouted, no_account, no_balance, late]) AS value,
           unnest([0.1, 0.1, 0.15, 0.1, 0.02, 0.05, 0.1]::DOUBLE[]) AS allowed
    FROM batches
    WINDOW earlier AS (ORDER BY INFORMATION_DATE)
)
SELECT * EXCLUDE (is_first), if(value IS NULL, is_first, value <= allowed) AS passed
FROM checks
