-- uses: legacy_decoded_records
SELECT * EXCLUDE (record_id), 'SRC' AS SOURCE_CODE FROM legacy_decoded_records
