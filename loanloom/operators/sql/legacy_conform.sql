-- uses: legacy_records
SELECT * EXCLUDE (record_id) FROM legacy_records
