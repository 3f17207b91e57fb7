-- uses: conformed_records
SELECT *,
       sum(row_count) OVER (PARTITION BY INFORMATION_DATE ORDER BY delay_days)
           / sum(row_count) OVER (PARTITION BY INFORMATION_DATE) AS share_known
FROM (
    SELECT INFORMATION_DATE,
           (published_at::DATE - INFORMATION_DATE)::INTEGER AS delay_days,
           count(*) AS row_count
    FROM conformed_records
    GROUP BY ALL
)
