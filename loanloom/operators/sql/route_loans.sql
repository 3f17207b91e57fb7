-- uses: conformed_records
SELECT record_id, ACCOUNT_NUMBER, INFORMATION_DATE, SOURCE_ACCOUNT_STATUS_CODE, OPEN_DATE, route
FROM conformed_records
