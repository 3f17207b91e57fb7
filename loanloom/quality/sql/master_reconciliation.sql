-- uses: conformed_records
WITH numbers AS (
    SELECT number, side, count(*) AS row_count, ltrim(trim(number, ' '), '0') AS bare
    FROM (SELECT ACCOUNT_NUMBER AS number, 'extract' AS side FROM conformed_records
          UNION ALL
          SELECT dm9_account_number, 'master' FROM account_master)
    WHERE number IS NOT NULL
    GROUP BY number, side
)
SELECT number AS account_number, side, row_count,
       EXISTS (FROM numbers o WHERE o.side <> n.side AND o.bare = n.bare) AS padding_only
FROM numbers n
WHERE NOT EXISTS (FROM numbers o WHERE o.side <> n.side AND o.number = n.number)
