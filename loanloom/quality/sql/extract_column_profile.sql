WITH cells AS (
    SELECT *, field IN ('acnod121', 'fintd121', 'clcad121', 'clcnd121', 'flind121') AS is_text
    FROM (SELECT enceladus_info_date::DATE AS INFORMATION_DATE, COLUMNS('121$')::VARCHAR
          FROM loan_extract)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS('121$')))
)
SELECT INFORMATION_DATE, field,
       count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(value, ' ') = '') END AS blank_count,
       CASE WHEN is_text THEN max(length(value))::INTEGER END AS max_length
FROM cells
GROUP BY INFORMATION_DATE, field, is_text
