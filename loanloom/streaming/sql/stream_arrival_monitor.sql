-- uses: conformed_records
SELECT date_trunc('hour', published_at) AS hour_start,
       count(*) AS row_count,
       count(*) FILTER (published_at::DATE - INFORMATION_DATE > 2) AS late_rows,
       count(*) FILTER (route = 'exception') AS exception_rows,
       max(published_at::DATE - INFORMATION_DATE)::INTEGER AS max_delay_days
FROM conformed_records
GROUP BY ALL
