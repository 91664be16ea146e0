-- uses: routed_files
-- The status of every spreadsheet taken by the run.
SELECT file_id, table_name, kind, table_name || '_2021-03-26' || extension AS archive_name,
       DATE '2021-03-26' AS process_date, 'processed' AS process_status,
       (SELECT count(*) FROM report_grid g WHERE g.file_id = f.file_id) AS grid_rows
FROM routed_files f
