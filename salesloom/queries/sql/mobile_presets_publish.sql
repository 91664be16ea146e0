-- uses: document_contents
-- What the mobile documents of the preset ranges hold.
SELECT * EXCLUDE (doc_target) FROM document_contents
WHERE doc_target = 'mobile' AND dt_range <> 'custom_date'
