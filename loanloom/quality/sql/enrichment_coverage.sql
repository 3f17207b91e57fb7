-- uses: match_counts
SELECT INFORMATION_DATE, SITE_CODE,
       count(*) AS accepted_rows,
       count(*) FILTER (master_matches > 0) AS with_master,
       count(*) FILTER (status_matches > 0) AS with_status,
       count(*) FILTER (type_matches > 0) AS with_type,
       count(*) FILTER (source_status_matches > 0) AS with_source_status,
       count(*) FILTER (product_matches > 0) AS with_product,
       count(*) FILTER (least(master_matches, status_matches, type_matches, source_status_matches,
                              product_matches) > 0) AS with_all
FROM match_counts
GROUP BY ALL
