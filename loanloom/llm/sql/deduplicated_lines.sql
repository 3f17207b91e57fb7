-- Each text without the lines that share 80% of their words with an earlier line, by comparing
-- all lines that share a word. Ids must be unique.
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1)::INTEGER - 1 AS number
    FROM documents
), sets AS (
    SELECT doc_id, number, row_number() OVER (ORDER BY doc_id, number) AS place,
           list_distinct(regexp_extract_all(
               translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+')) AS words
    FROM lines
), words AS (
    SELECT place, len(words) AS n, unnest(words) AS word FROM sets
), matched AS (
    SELECT later.place
    FROM words later JOIN words earlier ON later.word = earlier.word AND later.place > earlier.place
    WHERE 100 * least(later.n, earlier.n) >= 80 * greatest(later.n, earlier.n)
    GROUP BY later.place, earlier.place, later.n, earlier.n
    HAVING 100 * count(*) >= 80 * (later.n + earlier.n - count(*))
), marked AS (
    SELECT doc_id, number, line, place IN (FROM matched) AS removed
    FROM lines JOIN sets USING (doc_id, number)
)
SELECT doc_id,
       count(*) FILTER (removed) AS n_removed_lines,
       coalesce(list(number ORDER BY number) FILTER (removed), []) AS removed_lines,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '')
       END AS text
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
