-- Every extract row with its record id and the legacy layout.
SELECT record_id,
       fintd121 AS FINANCE_TYPE,
       flind121 AS FLEXI_LOAN_FLAG,
       try_cast(capod121 + scpod121 + baldd121 AS DECIMAL(15, 2)) AS ACCOUNT_BALANCE,
       lpad(acnod121, 16, '0') AS ACCOUNT_NUMBER,
       acstd121::VARCHAR AS SOURCE_ACCOUNT_STATUS_CODE,
       actpd121::VARCHAR AS SOURCE_ACCOUNT_TYPE_CODE,
       CASE WHEN acstd121 = 2 THEN dtscd121::DATE END AS CLOSED_DATE,
       rpad(ltrim(clcad121, ' '), 7, ' ') || lpad(ltrim(clcnd121, ' '), 3, '0') AS CUSTOMER_KEY,
       enceladus_info_date::DATE AS INFORMATION_DATE,
       efdcd121::DATE AS OPEN_DATE,
       siald121::VARCHAR AS SITE_CODE,
       capod121 AS INITIAL_INTEREST,
       scpod121 AS SUPPL_CAPITAL_OUTSTANDING,
       baldd121 AS BALANCE_DUE,
       dtlid121::DATE AS CONTRACT_TERM_CLOSE_DATE
FROM loan_extract
