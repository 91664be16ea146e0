-- uses: document_contents
-- The documents of one custom range: stored ones where there are any, else built ones.
WITH stored AS (
    SELECT doc_target, category, graph_type, 'stored' AS origin, max(process_date) AS process_date
    FROM chart_doc
    WHERE from_date = '2020-12-15' AND to_date = '2021-01-15'
      AND doc_target IN ('web', 'mobile') AND category IN ('direct', 'distributor')
    GROUP BY ALL
)
SELECT *, NULL::BIGINT AS record_count, NULL::DOUBLE AS total_million FROM stored
UNION ALL
SELECT doc_target, category, graph_type, 'built', DATE '2021-03-26', record_count, total_million
FROM document_contents ANTI JOIN stored USING (doc_target, category)
WHERE dt_range = 'custom_date'
