-- uses: conformed_records, report_records
SELECT load_no,
       (SELECT count(*) FROM conformed_records WHERE published_at >= since AND published_at < till)
           AS source_rows,
       (SELECT count(*) FROM conformed_records
        WHERE published_at >= since AND published_at < till AND route = 'exception')
           AS exception_rows,
       (SELECT count(*) FROM report_records WHERE published_at >= since AND published_at < till)
           AS report_rows,
       (SELECT count(*) FROM report_records WHERE published_at < till) AS table_rows
FROM (VALUES
    (1, TIMESTAMP '-infinity', TIMESTAMP '2024-07-15'),
    (2, TIMESTAMP '2024-07-15', TIMESTAMP '2025-01-15'),
    (3, TIMESTAMP '2025-01-15', TIMESTAMP 'infinity')
) AS loads (load_no, since, till)
