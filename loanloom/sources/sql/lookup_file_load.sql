-- uses: lookup_file_fields, lookup_file_columns, lookup_header_check
SELECT d.file_id, d.lookup_name,
       max(d.value) FILTER (loaded_as = 'code') AS code,
       max(d.value) FILTER (loaded_as = 'finance_type') AS finance_type,
       max(d.value) FILTER (loaded_as = 'product_code') AS product_code,
       max(d.value) FILTER (loaded_as = 'payload') AS payload
FROM lookup_file_fields d
LEFT JOIN lookup_file_fields h ON h.file_id = d.file_id AND h.line_no = 1 AND h.place = d.place
LEFT JOIN lookup_file_columns c ON c.lookup_name = d.lookup_name AND c.name = lower(h.value)
WHERE d.line_no > 1 AND d.file_id IN (SELECT file_id FROM lookup_header_check WHERE usable)
GROUP BY d.file_id, d.lookup_name, d.line_no
