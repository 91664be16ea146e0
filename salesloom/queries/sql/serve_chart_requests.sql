-- uses: range_requests, latest_preset_documents, latest_segment_documents
-- The outcome of each request, and the documents served.
WITH ranges AS (
    SELECT request_id, row_number() OVER (
               PARTITION BY doc_target, category, from_date, to_date
               ORDER BY requested_at, request_id) AS turn
    FROM range_requests
), requests AS (
    SELECT DISTINCT request_id, doc_target, lower(category) AS kind, date_range, turn,
           coalesce(from_date, '') || coalesce(to_date, '') = '' AS no_dates
    FROM chart_requests LEFT JOIN ranges USING (request_id)
), served AS (
    SELECT request_id, process_date
    FROM requests JOIN latest_segment_documents USING (doc_target) WHERE kind = 'rfm'
    UNION ALL
    SELECT request_id, process_date
    FROM requests JOIN latest_preset_documents USING (doc_target)
    WHERE no_dates AND kind = category AND date_range = dt_range
    UNION ALL
    SELECT request_id, process_date
    FROM range_requests JOIN chart_doc USING (doc_target, category, from_date, to_date)
)
SELECT request_id,
       CASE WHEN kind IS NULL OR kind NOT IN ('direct', 'distributor', 'rfm')
                THEN 'unknown_category'
            WHEN kind = 'rfm' THEN 'segments' WHEN no_dates THEN 'preset'
            WHEN turn IS NULL THEN 'bad_range' WHEN count(process_date) > 0 THEN 'stored'
            WHEN turn = 1 THEN 'compute' ELSE 'reused' END AS outcome,
       count(process_date) AS documents, max(process_date) AS process_date
FROM requests LEFT JOIN served USING (request_id) GROUP BY request_id, kind, no_dates, turn
