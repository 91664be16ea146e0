-- The uploaded spreadsheets with the kind that their names stand for.
SELECT file_id, uploaded_at, split_part(file_name, '.', 1) AS table_name,
       file_name[length(table_name) + 1:] AS extension,
       CASE WHEN contains(lower(table_name), 'customer') THEN 'master'
            WHEN contains(lower(table_name), 'distributor') THEN 'distributor'
            ELSE 'direct' END AS kind
FROM drop_files
WHERE contains(mime_type, 'sheet') OR contains(mime_type, 'ms-excel')
