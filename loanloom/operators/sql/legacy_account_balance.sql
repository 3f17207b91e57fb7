-- uses: legacy_traced_records
SELECT record_id, capod121, scpod121, baldd121, ACCOUNT_BALANCE FROM legacy_traced_records
