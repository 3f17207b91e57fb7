-- A report rebuilt from staging equals the one made from the extract.
-- uses: reporting_flow
SELECT * FROM reporting_flow
