-- uses: conform_loans
WITH in_cents AS (
    SELECT * REPLACE (
        CAPITAL_OUSTANDING::DECIMAL(38, 2) AS CAPITAL_OUSTANDING,
        SUPPLEMENTRY_CAPITAL_OUTSTANDING::DECIMAL(38, 2) AS SUPPLEMENTRY_CAPITAL_OUTSTANDING,
        BALANCE_DUE::DECIMAL(38, 2) AS BALANCE_DUE,
        INTEREST_OUSTANDING::DECIMAL(38, 2) AS INTEREST_OUSTANDING,
        SUPPLEMENTARY_INTEREST_OUTSTANDING::DECIMAL(38, 2) AS SUPPLEMENTARY_INTEREST_OUTSTANDING)
    FROM conform_loans
), lines AS (
    SELECT INFORMATION_DATE, ACCOUNT_BALANCE,
           concat(UNPACK(coalesce(length(COLUMNS(*)::VARCHAR) || ':' || COLUMNS(*)::VARCHAR, '-')))
               AS line
    FROM in_cents
)
SELECT INFORMATION_DATE,
       count(*) AS row_count,
       coalesce(sum(ACCOUNT_BALANCE), 0) AS balance_total,
       sum(('0x' || left(md5(line), 15))::BIGINT)::DECIMAL(38, 0) AS hash_total
FROM lines
GROUP BY ALL
