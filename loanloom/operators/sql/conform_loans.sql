-- uses: conformed_records
SELECT * EXCLUDE (record_id, published_at, route) FROM conformed_records
