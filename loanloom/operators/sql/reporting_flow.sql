-- uses: report_records
SELECT * EXCLUDE (record_id, published_at) FROM report_records
