-- uses: traced_records
SELECT record_id, fintd121, FINANCE_TYPE FROM traced_records
