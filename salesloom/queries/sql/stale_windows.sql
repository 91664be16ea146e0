-- uses: stale_range_documents
-- The outdated custom ranges, named by their dates.
SELECT DISTINCT category AS channel, from_date || '/' || to_date AS dt_range,
       from_date::DATE AS cutoff, to_date::DATE AS last_day
FROM stale_range_documents
