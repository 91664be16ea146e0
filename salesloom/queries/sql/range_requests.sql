-- The requests for a valid custom range of a sales channel.
SELECT DISTINCT request_id, requested_at, doc_target, lower(category) AS category, from_date,
       to_date
FROM chart_requests
WHERE lower(category) IN ('direct', 'distributor') AND @date(from_date) <= @date(to_date)
