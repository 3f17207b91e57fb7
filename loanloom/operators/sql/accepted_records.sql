-- uses: conformed_records
SELECT * FROM conformed_records WHERE route = 'accepted'
