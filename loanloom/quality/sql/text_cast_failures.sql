-- uses: text_values
SELECT record_id, field, raw_value, if(trim(raw_value, ' ') = '', 'blank', 'unreadable') AS reason
FROM text_values
WHERE raw_value IS NOT NULL
  AND CASE WHEN field = 'fintd121' THEN number IS NULL
           WHEN field IN ('dtscd121', 'efdcd121', 'dtlid121', 'enceladus_info_date')
               THEN day IS NULL
           ELSE amount IS NULL END
