-- uses: traced_records
SELECT record_id, capod121, scpod121, baldd121, intod121, sinod121,
       CAPITAL_OUSTANDING, SUPPLEMENTRY_CAPITAL_OUTSTANDING, BALANCE_DUE,
       INTEREST_OUSTANDING, SUPPLEMENTARY_INTEREST_OUTSTANDING
FROM traced_records
