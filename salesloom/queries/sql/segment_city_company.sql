-- uses: segment_company
-- The companies of each city and segment, with their measures, as aligned lists.
SELECT city, segment, measure, list(company ORDER BY company, customer_id) AS labels,
       list(measure_value ORDER BY company, customer_id) AS data, color
FROM segment_company GROUP BY ALL
