-- Lists the entries that are in force on each batch date, and matches loans by that date.
-- uses: conformed_records, lookup_entries, lookup_file_load
WITH accepted AS (
    FROM conformed_records WHERE route = 'accepted'
), in_force AS (
    SELECT INFORMATION_DATE AS day, lookup_name, file_id
    FROM (SELECT DISTINCT INFORMATION_DATE FROM accepted)
    JOIN lookup_files ON received_on <= INFORMATION_DATE
    WHERE file_id IN (SELECT file_id FROM lookup_file_load)
    QUALIFY row_number() OVER (PARTITION BY day, lookup_name
                               ORDER BY received_on DESC, file_id DESC) = 1
), dated AS (
    SELECT day, lookup_name, code,
           try_cast(regexp_extract(finance_type, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
                    AS INTEGER) AS finance,
           product_code AS product, payload
    FROM in_force JOIN lookup_file_load USING (lookup_name, file_id)
    UNION ALL
    SELECT day, e.*
    FROM (SELECT DISTINCT INFORMATION_DATE AS day FROM accepted) d, lookup_entries e
    WHERE NOT EXISTS (FROM in_force f WHERE f.day = d.day AND f.lookup_name = e.lookup_name)
), file_ids AS (
    SELECT day,
           max(file_id) FILTER (lookup_name = 'account_status_lookup') AS status_file_id,
           max(file_id) FILTER (lookup_name = 'source_account_type_lookup') AS type_file_id,
           max(file_id) FILTER (lookup_name = 'source_account_status_lookup')
               AS source_status_file_id,
           max(file_id) FILTER (lookup_name = 'product_code_lookup') AS product_file_id
    FROM in_force
    GROUP BY day
)
SELECT r.* EXCLUDE (record_id, published_at, route),
       m.dm9_status, m.dm9_status_date, m.dm9_prior_account, m.dm9_note,
       s.payload AS account_status_code,
       t.payload AS source_account_type,
       d.payload AS source_account_status,
       p.payload AS product_sub_code,
       'SRC' AS SOURCE_CODE,
       f.* EXCLUDE (day)
FROM accepted r
LEFT JOIN account_master m ON m.dm9_account_number = r.ACCOUNT_NUMBER
LEFT JOIN file_ids f ON f.day = r.INFORMATION_DATE
LEFT JOIN dated s ON s.lookup_name = 'account_status_lookup' AND s.day = r.INFORMATION_DATE
      AND s.code = r.SOURCE_ACCOUNT_STATUS_CODE
LEFT JOIN dated t ON t.lookup_name = 'source_account_type_lookup' AND t.day = r.INFORMATION_DATE
      AND t.code = r.SOURCE_ACCOUNT_TYPE_CODE AND t.finance = r.FINANCE_TYPE
LEFT JOIN dated d ON d.lookup_name = 'source_account_status_lookup' AND d.day = r.INFORMATION_DATE
      AND d.code = r.SOURCE_ACCOUNT_STATUS_CODE
LEFT JOIN dated p ON p.lookup_name = 'product_code_lookup' AND p.day = r.INFORMATION_DATE
      AND p.code = r.SOURCE_ACCOUNT_TYPE_CODE AND p.finance = r.FINANCE_TYPE AND p.product = 'LOAN'
