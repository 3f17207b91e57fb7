-- Each record's ten typed fields in the text feed, with what they read as.
WITH fields AS (
    SELECT record_id, field, raw_value,
           regexp_replace(raw_value, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare
    FROM (SELECT DISTINCT * FROM loan_extract_text)
    UNPIVOT INCLUDE NULLS (raw_value FOR field IN (
        fintd121, capod121, scpod121, baldd121, intod121, sinod121,
        dtscd121, efdcd121, dtlid121, enceladus_info_date))
)
SELECT record_id, field, raw_value,
       CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN try_cast(bare AS INTEGER) END AS number,
       CASE WHEN regexp_full_match(bare, '[+-]?\d+(\.\d+)?')
            THEN try_cast(try_cast(bare AS DECIMAL(38, 2)) AS DECIMAL(15, 2)) END AS amount,
       CASE WHEN bare NOT LIKE '0000%' AND regexp_full_match(
                     bare, '\d{4}-\d\d?-\d\d?([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(regexp_extract(bare, '^[\d-]+') AS DATE) END AS day
FROM fields
