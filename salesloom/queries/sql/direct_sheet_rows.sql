-- uses: routed_files
-- The rows of the direct reports, numbered without gaps.
SELECT file_id, row_no, cells,
       row_number() OVER (PARTITION BY file_id ORDER BY row_no) AS n,
       row_no = max(row_no) OVER (PARTITION BY file_id) AS is_last
FROM report_grid JOIN routed_files USING (file_id)
WHERE kind = 'direct' AND sheet = 'Sheet1'
