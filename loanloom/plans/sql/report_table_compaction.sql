-- uses: report_records
SELECT INFORMATION_DATE,
       count(*) AS row_count,
       coalesce(sum(ACCOUNT_BALANCE), 0) AS balance_total,
       count(DISTINCT published_at::DATE) AS files_before,
       (count(*) + 999999) // 1000000 AS files_after
FROM report_records
GROUP BY ALL
