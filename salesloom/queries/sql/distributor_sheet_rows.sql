-- uses: routed_files
-- The rows of the distributor reports, with trimmed cells.
SELECT file_id, row_no, [nullif(@strip(cell), '') FOR cell IN cells] AS cells
FROM report_grid JOIN routed_files USING (file_id)
WHERE kind = 'distributor' AND sheet = 'Sheet1'
