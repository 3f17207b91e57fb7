-- uses: traced_records
SELECT record_id, capod121, scpod121, baldd121, intod121, sinod121, ACCOUNT_BALANCE
FROM traced_records
