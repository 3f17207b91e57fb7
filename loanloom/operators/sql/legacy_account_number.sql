-- uses: legacy_traced_records
SELECT record_id, acnod121, ACCOUNT_NUMBER FROM legacy_traced_records
