-- uses: accepted_records
SELECT * EXCLUDE (record_id, published_at, route) FROM accepted_records
