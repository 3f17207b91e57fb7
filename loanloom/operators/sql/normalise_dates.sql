-- uses: traced_records
SELECT record_id, enceladus_info_date, efdcd121, dtlid121, INFORMATION_DATE, OPEN_DATE, EXPIRY_DATE
FROM traced_records
