-- uses: traced_records
SELECT record_id, acstd121, actpd121, siald121,
       SOURCE_ACCOUNT_STATUS_CODE, SOURCE_ACCOUNT_TYPE_CODE, SITE_CODE
FROM traced_records
