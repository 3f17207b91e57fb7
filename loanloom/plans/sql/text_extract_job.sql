-- uses: text_values
WITH typed AS (
    SELECT record_id,
           max(number) FILTER (field = 'fintd121') AS finance,
           max(amount) FILTER (field = 'capod121') AS capital,
           max(amount) FILTER (field = 'scpod121') AS more_capital,
           max(amount) FILTER (field = 'baldd121') AS due,
           max(amount) FILTER (field = 'intod121') AS interest,
           max(amount) FILTER (field = 'sinod121') AS more_interest,
           max(day) FILTER (field = 'dtscd121') AS changed,
           max(day) FILTER (field = 'efdcd121') AS opened,
           max(day) FILTER (field = 'dtlid121') AS expires,
           max(day) FILTER (field = 'enceladus_info_date') AS batch
    FROM text_values
    GROUP BY ALL
)
SELECT record_id,
       coalesce(finance, 0) AS FINANCE_TYPE,
       (capital + more_capital + due + interest + more_interest)::DECIMAL(19, 2) AS ACCOUNT_BALANCE,
       lpad(acnod121, 25, '0') AS ACCOUNT_NUMBER,
       acstd121 AS SOURCE_ACCOUNT_STATUS_CODE,
       actpd121 AS SOURCE_ACCOUNT_TYPE_CODE,
       CASE WHEN acstd121 IN ('10', '97', '98', '99') THEN changed END AS CLOSED_DATE,
       rpad(ltrim(clcad121, ' '), 7, ' ') || lpad(ltrim(clcnd121, ' '), 3, '0') AS CIF_CUSTOMER_KEY,
       batch AS INFORMATION_DATE,
       opened AS OPEN_DATE,
       siald121 AS SITE_CODE,
       capital::DECIMAL(38, 10) AS CAPITAL_OUSTANDING,
       more_capital::DECIMAL(38, 10) AS SUPPLEMENTRY_CAPITAL_OUTSTANDING,
       due::DECIMAL(38, 10) AS BALANCE_DUE,
       interest::DECIMAL(38, 10) AS INTEREST_OUSTANDING,
       more_interest::DECIMAL(38, 10) AS SUPPLEMENTARY_INTEREST_OUTSTANDING,
       expires AS EXPIRY_DATE,
       NULL::DECIMAL(38, 10) AS PRE_PAYMENT_AMOUNT,
       'LOAN' AS PRODUCT_CODE,
       NULL::VARCHAR AS PRODUCT_SUB_STATUS,
       CASE WHEN acstd121 IS NULL OR opened IS NULL THEN 'null_field'
            WHEN acstd121 IN ('0', '2', '3', '4', '5', '6', '7', '8')
                THEN if(opened = DATE '9999-01-01', 'exception', 'excluded_status')
            ELSE if(opened = DATE '9999-01-01', 'unopened', 'accepted')
       END AS route
FROM loan_extract_text
JOIN typed USING (record_id)
