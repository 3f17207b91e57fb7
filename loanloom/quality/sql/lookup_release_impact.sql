-- uses: accepted_records, lookup_entries, lookup_header_check, lookup_file_load
WITH files AS (SELECT file_id, lookup_name FROM lookup_header_check WHERE usable),
entries AS (
    SELECT file_id, false AS offered, lookup_name, code, finance, product, payload
    FROM files JOIN lookup_entries USING (lookup_name)
    UNION ALL
    SELECT file_id, true, lookup_name, code,
           try_cast(regexp_extract(finance_type, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
                    AS INTEGER),
           product_code, payload
    FROM lookup_file_load
),
loans AS (
    SELECT SOURCE_ACCOUNT_STATUS_CODE AS status, SOURCE_ACCOUNT_TYPE_CODE AS type_code,
           FINANCE_TYPE, count(*) AS n
    FROM accepted_records
    GROUP BY ALL
),
matched AS (
    SELECT file_id, n,
           count(*) FILTER (NOT offered) AS before,
           count(*) FILTER (offered) AS after,
           list_sort(list(DISTINCT coalesce('=' || payload, '')) FILTER (NOT offered))
               <> list_sort(list(DISTINCT coalesce('=' || payload, '')) FILTER (offered)) AS differs
    FROM loans
    JOIN entries ON CASE lookup_name
        WHEN 'product_code_lookup'
            THEN code = type_code AND finance = FINANCE_TYPE AND product = 'LOAN'
        WHEN 'source_account_type_lookup' THEN code = type_code AND finance = FINANCE_TYPE
        ELSE code = status END
    GROUP BY file_id, status, type_code, FINANCE_TYPE, n
)
SELECT file_id, lookup_name,
       coalesce(sum(n) FILTER (before = 0), 0)::BIGINT AS gained_rows,
       coalesce(sum(n) FILTER (after = 0), 0)::BIGINT AS lost_rows,
       coalesce(sum(n) FILTER (before > 0 AND after > 0 AND differs), 0)::BIGINT AS changed_rows,
       ((SELECT count(*) FROM accepted_records)
        + coalesce(sum(n * (greatest(before, 1) - 1)), 0))::BIGINT AS rows_before,
       ((SELECT count(*) FROM accepted_records)
        + coalesce(sum(n * (greatest(after, 1) - 1)), 0))::BIGINT AS rows_after
FROM files
LEFT JOIN matched USING (file_id)
GROUP BY file_id, lookup_name
