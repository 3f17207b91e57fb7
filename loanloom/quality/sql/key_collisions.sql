WITH keyed (key_kind, key_value, raw, cut) AS (
    SELECT 'account', lpad(acnod121, 25, '0'), [acnod121], length(acnod121) > 25 FROM loan_extract
    UNION ALL
    SELECT 'legacy_account', lpad(acnod121, 16, '0'), [acnod121], length(acnod121) > 16
    FROM loan_extract
    UNION ALL
    SELECT 'customer',
           rpad(ltrim(clcad121, ' '), 7, ' ') || lpad(ltrim(clcnd121, ' '), 3, '0'),
           [clcad121, clcnd121],
           length(ltrim(clcad121, ' ')) > 7 OR length(ltrim(clcnd121, ' ')) > 3
    FROM loan_extract
)
SELECT key_kind, key_value,
       count(DISTINCT raw) AS raw_variants, count(*) AS row_count, bool_or(cut) AS was_cut
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY key_kind, key_value
HAVING raw_variants > 1
