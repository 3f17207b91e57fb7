-- uses: conformed_records
SELECT INFORMATION_DATE, route,
       count(*) AS row_count,
       coalesce(sum(ACCOUNT_BALANCE), 0) AS balance_total,
       max(published_at) AS last_published
FROM conformed_records
GROUP BY ALL
