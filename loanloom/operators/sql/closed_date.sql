-- uses: traced_records
SELECT record_id, acstd121, dtscd121, CLOSED_DATE FROM traced_records
