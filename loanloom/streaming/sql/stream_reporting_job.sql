-- The report of all deliveries together equals the one of the batch job.
-- uses: reporting_flow
SELECT * FROM reporting_flow
