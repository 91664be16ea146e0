-- uses: direct_report_lines, distributor_report_lines
-- The layout status, size and empty columns of each sales report.
WITH sheet AS (
    SELECT file_id, count(*) AS row_count, max(len(cells)) AS width,
           flatten(list([i FOR i IN range(1, len(cells) + 1) IF cells[i] IS NOT NULL])) AS used
    FROM report_grid WHERE sheet = 'Sheet1' GROUP BY file_id
), layout AS (
    SELECT file_id, true AS usable FROM direct_headers
    UNION ALL SELECT file_id, bool_and(usable) FROM distributor_headers GROUP BY file_id
), lines AS (
    SELECT file_id, count(*) AS line_count FROM direct_report_lines GROUP BY file_id
    UNION ALL SELECT file_id, count(*) FROM distributor_report_lines GROUP BY file_id
)
SELECT file_id, kind,
       CASE WHEN row_count IS NULL THEN 'no_sheet' WHEN usable IS NULL THEN 'no_header'
            WHEN NOT usable THEN 'bad_block' WHEN line_count IS NULL THEN 'no_lines'
            ELSE 'ok' END AS status,
       coalesce(line_count, 0) AS line_count, coalesce(row_count, 0) AS row_count,
       coalesce(sheet.width, 0)::INTEGER AS width,
       [i::INTEGER FOR i IN range(1, coalesce(sheet.width, 0) + 1) IF NOT list_contains(used, i)]
           AS empty_columns
FROM routed_files
LEFT JOIN sheet USING (file_id) LEFT JOIN layout USING (file_id) LEFT JOIN lines USING (file_id)
WHERE kind <> 'master'
