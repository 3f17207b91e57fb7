-- The batch dates that have snapshots, with their neighbours.
-- uses: account_snapshots
SELECT INFORMATION_DATE,
       row_number() OVER (ORDER BY INFORMATION_DATE) AS batch_no,
       lag(INFORMATION_DATE) OVER (ORDER BY INFORMATION_DATE) AS previous_date,
       lead(INFORMATION_DATE) OVER (ORDER BY INFORMATION_DATE) AS next_date
FROM (SELECT DISTINCT INFORMATION_DATE FROM account_snapshots)
