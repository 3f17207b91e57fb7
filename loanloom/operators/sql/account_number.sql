-- uses: traced_records
SELECT record_id, acnod121, ACCOUNT_NUMBER FROM traced_records
