-- Every raw extract row beside its columns of the legacy layout.
-- uses: legacy_records
SELECT * FROM loan_extract JOIN (SELECT DISTINCT * FROM legacy_records) USING (record_id)
