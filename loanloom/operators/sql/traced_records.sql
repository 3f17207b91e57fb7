-- Every raw extract row beside its columns of the current layout.
-- uses: conformed_records
SELECT *
FROM loan_extract
JOIN (SELECT DISTINCT * FROM conformed_records) USING (record_id, published_at)
