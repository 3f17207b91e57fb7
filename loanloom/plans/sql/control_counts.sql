-- uses: exceptions_split, reporting_flow
SELECT (SELECT count(*) FROM loan_extract) AS source_rows,
       (SELECT count(*) FROM exceptions_split) AS exception_rows,
       (SELECT count(*) FROM reporting_flow) AS report_rows
