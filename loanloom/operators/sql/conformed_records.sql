-- Every extract row with its publication stamps, the current layout and its route.
SELECT *,
       CASE WHEN SOURCE_ACCOUNT_STATUS_CODE IS NULL OR OPEN_DATE IS NULL THEN 'null_field'
            WHEN SOURCE_ACCOUNT_STATUS_CODE IN ('0', '2', '3', '4', '5', '6', '7', '8')
                THEN if(OPEN_DATE = DATE '9999-01-01', 'exception', 'excluded_status')
            ELSE if(OPEN_DATE = DATE '9999-01-01', 'unopened', 'accepted')
       END AS route
FROM (
    SELECT record_id,
           published_at,
           coalesce(try_cast(regexp_extract(fintd121, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
                             AS INTEGER), 0) AS FINANCE_TYPE,
           (capod121 + scpod121 + baldd121 + intod121 + sinod121)::DECIMAL(19, 2)
               AS ACCOUNT_BALANCE,
           lpad(acnod121, 25, '0') AS ACCOUNT_NUMBER,
           acstd121::VARCHAR AS SOURCE_ACCOUNT_STATUS_CODE,
           actpd121::VARCHAR AS SOURCE_ACCOUNT_TYPE_CODE,
           CASE WHEN acstd121 IN (10, 97, 98, 99) THEN dtscd121::DATE END AS CLOSED_DATE,
           rpad(ltrim(clcad121, ' '), 7, ' ') || lpad(ltrim(clcnd121, ' '), 3, '0')
               AS CIF_CUSTOMER_KEY,
           enceladus_info_date::DATE AS INFORMATION_DATE,
           efdcd121::DATE AS OPEN_DATE,
           siald121::VARCHAR AS SITE_CODE,
           capod121::DECIMAL(38, 10) AS CAPITAL_OUSTANDING,
           scpod121::DECIMAL(38, 10) AS SUPPLEMENTRY_CAPITAL_OUTSTANDING,
           baldd121::DECIMAL(38, 10) AS BALANCE_DUE,
           intod121::DECIMAL(38, 10) AS INTEREST_OUSTANDING,
           sinod121::DECIMAL(38, 10) AS SUPPLEMENTARY_INTEREST_OUTSTANDING,
           dtlid121::DATE AS EXPIRY_DATE,
           NULL::DECIMAL(38, 10) AS PRE_PAYMENT_AMOUNT,
           'LOAN' AS PRODUCT_CODE,
           NULL::VARCHAR AS PRODUCT_SUB_STATUS
    FROM loan_extract
)
