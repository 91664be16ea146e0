-- uses: routed_files
-- The status of every spreadsheet, dated by its upload.
SELECT file_id, table_name, kind, table_name || '_' || day || extension AS archive_name,
       day AS process_date, 'processed' AS process_status
FROM (SELECT *, make_timestamp(epoch_us(uploaded_at))::DATE AS day FROM routed_files)
