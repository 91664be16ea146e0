-- uses: distributor_headers
-- The series blocks of the distributor reports.
SELECT file_id, start_row, end_row, series_num, [header[c] FOR c IN qty_cols] AS skus, usable
FROM distributor_headers
