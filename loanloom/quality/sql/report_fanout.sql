-- uses: match_counts
SELECT DISTINCT record_id, ACCOUNT_NUMBER, INFORMATION_DATE,
       master_matches, status_matches, type_matches, source_status_matches, product_matches,
       greatest(master_matches, 1) * greatest(status_matches, 1) * greatest(type_matches, 1)
           * greatest(source_status_matches, 1) * greatest(product_matches, 1) AS report_rows,
       (ACCOUNT_BALANCE * (report_rows - 1))::DECIMAL(38, 2) AS overstated_balance
FROM match_counts
WHERE report_rows > 1
