-- Writing the report and reading it back changes no row.
-- uses: reporting_flow
SELECT * FROM reporting_flow
