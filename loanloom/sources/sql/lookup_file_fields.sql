-- Every field of every non-empty line of the offered files; line 1 is the header.
WITH split_files AS (
    SELECT file_id, lookup_name,
           list_filter(string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM lookup_files
),
split_lines AS (
    SELECT file_id, lookup_name, generate_subscripts(lines, 1) AS line_no,
           regexp_extract_all(unnest(lines) || ',', '("(?:\\"|[^"])*"|[^,]*),', 1) AS fields
    FROM split_files
)
SELECT file_id, lookup_name, line_no, place,
       nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '') AS value
FROM (SELECT *, generate_subscripts(fields, 1) AS place, unnest(fields) AS field FROM split_lines)
