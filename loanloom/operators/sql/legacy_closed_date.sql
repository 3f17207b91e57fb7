-- uses: legacy_traced_records
SELECT record_id, acstd121, dtscd121, CLOSED_DATE FROM legacy_traced_records
