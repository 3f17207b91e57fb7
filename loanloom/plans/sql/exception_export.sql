-- Writing the exceptions as CSV and reading them back changes no row.
-- uses: exceptions_split
SELECT * FROM exceptions_split
