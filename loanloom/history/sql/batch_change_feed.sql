-- uses: account_snapshots, batch_calendar
WITH cells AS (
    FROM (SELECT record_id, ACCOUNT_NUMBER, INFORMATION_DATE,
                 COLUMNS(* EXCLUDE (record_id, ACCOUNT_NUMBER, INFORMATION_DATE, versions,
                                    loan_state))::VARCHAR
          FROM account_snapshots)
    UNPIVOT INCLUDE NULLS (
        value FOR name IN (COLUMNS(* EXCLUDE (record_id, ACCOUNT_NUMBER, INFORMATION_DATE))))
),
earlier AS (
    SELECT cells.* REPLACE (next_date AS INFORMATION_DATE)
    FROM cells JOIN batch_calendar USING (INFORMATION_DATE) WHERE next_date IS NOT NULL
),
later AS (
    SELECT cells.* FROM cells JOIN batch_calendar USING (INFORMATION_DATE) WHERE batch_no > 1
),
differences AS (
    SELECT INFORMATION_DATE, ACCOUNT_NUMBER,
           string_agg(name, ',' ORDER BY name) AS names,
           max(earlier.record_id) AS old_record_id,
           max(later.record_id) AS new_record_id
    FROM earlier FULL JOIN later USING (INFORMATION_DATE, ACCOUNT_NUMBER, name)
    WHERE earlier.value IS DISTINCT FROM later.value
    GROUP BY ALL
)
SELECT INFORMATION_DATE, ACCOUNT_NUMBER,
       CASE WHEN old_record_id IS NULL THEN 'insert'
            WHEN new_record_id IS NULL THEN 'delete'
            ELSE 'update'
       END AS change_type,
       CASE WHEN change_type = 'update' THEN names END AS changed_columns,
       old_record_id, new_record_id
FROM differences
