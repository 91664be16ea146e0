-- uses: document_contents
-- What the web documents of the preset ranges hold.
SELECT * EXCLUDE (doc_target) FROM document_contents
WHERE doc_target = 'web' AND dt_range <> 'custom_date'
