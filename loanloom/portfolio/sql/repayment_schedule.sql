-- Spreads every loan over its own months.
-- uses: account_snapshots
WITH owing AS (
    SELECT *, (100 * CAPITAL_OUSTANDING::DECIMAL(18, 2))::BIGINT AS cents,
           CASE WHEN year(EXPIRY_DATE) <> 9999 AND EXPIRY_DATE <> DATE '1900-01-01'
                THEN greatest(date_diff('month', INFORMATION_DATE, EXPIRY_DATE), 1) END AS months
    FROM account_snapshots
    WHERE loan_state = 'live' AND CAPITAL_OUSTANDING > 0
      AND INFORMATION_DATE = (SELECT max(INFORMATION_DATE) FROM account_snapshots)
), instalments AS (
    SELECT *, unnest(coalesce(generate_series(1, months), [NULL])) AS ahead FROM owing
)
SELECT FINANCE_TYPE,
       last_day(INFORMATION_DATE + to_months(ahead::INTEGER)) AS month_end,
       count(*) AS loans,
       (sum(cents // coalesce(months, 1) + if(ahead = months, cents % months, 0))::DECIMAL(34, 0)
           * 0.01)::DECIMAL(38, 2) AS repayment
FROM instalments
GROUP BY ALL
