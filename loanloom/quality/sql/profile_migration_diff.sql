-- uses: conformed_records, legacy_records
SELECT c.INFORMATION_DATE, c.SOURCE_ACCOUNT_STATUS_CODE,
       count(*) AS row_count,
       count(*) FILTER (route <> 'accepted') AS dropped_rows,
       count(*) FILTER (c.ACCOUNT_BALANCE IS DISTINCT FROM l.ACCOUNT_BALANCE) AS balance_differs,
       count(*) FILTER (c.CLOSED_DATE IS DISTINCT FROM l.CLOSED_DATE) AS closed_date_differs,
       count(*) FILTER (ltrim(c.ACCOUNT_NUMBER, '0') IS DISTINCT FROM ltrim(l.ACCOUNT_NUMBER, '0'))
           AS number_differs,
       count(*) FILTER (c.FINANCE_TYPE::VARCHAR IS DISTINCT FROM l.FINANCE_TYPE)
           AS finance_type_differs,
       coalesce(sum(c.ACCOUNT_BALANCE - l.ACCOUNT_BALANCE), 0) AS balance_gap
FROM conformed_records c
JOIN (SELECT DISTINCT * FROM legacy_records) l USING (record_id)
GROUP BY ALL
