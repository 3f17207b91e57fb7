-- uses: conformed_records
WITH cells AS (
    FROM (SELECT INFORMATION_DATE AS day, SOURCE_ACCOUNT_STATUS_CODE, SOURCE_ACCOUNT_TYPE_CODE,
                 FINANCE_TYPE::VARCHAR AS FINANCE_TYPE, SITE_CODE
          FROM conformed_records)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (day))))
),
pairs AS (
    SELECT day AS later, lag(day) OVER (ORDER BY day) AS earlier
    FROM (SELECT DISTINCT day FROM cells)
    QUALIFY earlier IS NOT NULL
),
counts AS (
    SELECT later, field, value,
           count(*) FILTER (day = later) AS now, count(*) FILTER (day = earlier) AS before
    FROM pairs JOIN cells ON day IN (earlier, later)
    GROUP BY later, field, value
),
shares AS (
    SELECT *,
           (now + 1) / (sum(now) OVER batch + count(*) OVER batch) AS p,
           (before + 1) / (sum(before) OVER batch + count(*) OVER batch) AS q
    FROM counts
    WINDOW batch AS (PARTITION BY later, field)
)
SELECT later AS INFORMATION_DATE, field,
       count(*) AS categories,
       count(*) FILTER (before = 0) AS new_categories,
       sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
