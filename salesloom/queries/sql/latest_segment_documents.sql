-- The newest segmentation documents of each target.
SELECT doc_target, graph_type, process_date, json_file
FROM chart_doc WHERE category = 'rfm'
QUALIFY process_date = max(process_date) OVER (PARTITION BY doc_target)
