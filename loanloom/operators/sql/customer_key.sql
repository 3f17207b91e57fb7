-- uses: traced_records
SELECT record_id, clcad121, clcnd121, CIF_CUSTOMER_KEY FROM traced_records
