-- uses: report_records
SELECT INFORMATION_DATE, count(*) AS row_count, coalesce(sum(ACCOUNT_BALANCE), 0) AS balance_total
FROM report_records
WHERE published_at::DATE - INFORMATION_DATE <= 2
   OR INFORMATION_DATE = (SELECT max(enceladus_info_date)::DATE FROM loan_extract)
GROUP BY ALL
