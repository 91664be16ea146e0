-- The newest documents of each preset range.
SELECT doc_target, category, dt_range, graph_type, process_date, json_file
FROM chart_doc WHERE category IN ('direct', 'distributor') AND to_date = ''
QUALIFY process_date = max(process_date) OVER (PARTITION BY doc_target, category, dt_range)
