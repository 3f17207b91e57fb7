-- uses: conformed_records
SELECT DISTINCT * EXCLUDE (route) FROM conformed_records
