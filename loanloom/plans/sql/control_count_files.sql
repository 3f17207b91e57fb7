-- uses: exceptions_split, reporting_flow
SELECT file_name, '[' || row_count || ']' AS line, row_count
FROM (
    SELECT '_sourceCount' AS file_name, count(*) AS row_count FROM loan_extract
    UNION ALL SELECT '_exceptionFileCount', count(*) FROM exceptions_split
    UNION ALL SELECT '_ParquetCount', count(*) FROM reporting_flow
)
