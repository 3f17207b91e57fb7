-- uses: match_counts
WITH misses AS (
    SELECT 'account_status_lookup' AS lookup_name, SOURCE_ACCOUNT_STATUS_CODE AS code,
           NULL::INTEGER AS finance, *
    FROM match_counts WHERE status_matches = 0
    UNION ALL
    SELECT 'source_account_type_lookup', SOURCE_ACCOUNT_TYPE_CODE, FINANCE_TYPE, *
    FROM match_counts WHERE type_matches = 0
    UNION ALL
    SELECT 'source_account_status_lookup', SOURCE_ACCOUNT_STATUS_CODE, NULL, *
    FROM match_counts WHERE source_status_matches = 0
    UNION ALL
    SELECT 'product_code_lookup', SOURCE_ACCOUNT_TYPE_CODE, FINANCE_TYPE, *
    FROM match_counts WHERE product_matches = 0
)
SELECT lookup_name, code, finance AS finance_type,
       count(*) AS row_count,
       count(DISTINCT ACCOUNT_NUMBER) AS accounts,
       min(INFORMATION_DATE) AS first_seen,
       max(INFORMATION_DATE) AS last_seen,
       coalesce(sum(ACCOUNT_BALANCE), 0) AS balance_total
FROM misses
GROUP BY lookup_name, code, finance
