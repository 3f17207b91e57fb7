-- uses: conformed_records
WITH gaps AS (
    SELECT SITE_CODE, published_at, INFORMATION_DATE,
           published_at > lag(published_at) OVER (PARTITION BY SITE_CODE ORDER BY published_at)
                          + INTERVAL 30 MINUTES AS after_pause
    FROM conformed_records
),
sessions AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY SITE_CODE ORDER BY published_at)
               AS session_no
    FROM gaps
)
SELECT SITE_CODE,
       min(published_at) AS first_published,
       max(published_at) AS last_published,
       count(*) AS row_count,
       min(INFORMATION_DATE) AS oldest_batch,
       max(INFORMATION_DATE) AS newest_batch
FROM sessions
GROUP BY SITE_CODE, session_no
