-- uses: range_requests
-- The stored documents of the requested ranges.
SELECT doc_target, category, from_date, to_date, graph_type, process_date, json_file, requests
FROM chart_doc JOIN (
    SELECT doc_target, category, from_date, to_date, count(*) AS requests
    FROM range_requests GROUP BY ALL
) USING (doc_target, category, from_date, to_date)
