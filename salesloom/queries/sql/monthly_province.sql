-- uses: monthly_lines
-- The revenue of each province in every month with sales.
WITH entities AS (
    SELECT DISTINCT channel, province FROM chart_lines
)
SELECT channel, province, month_start, label,
       @sum(amount_million)::DOUBLE AS amount_million
FROM entities e
JOIN (SELECT DISTINCT channel, month_start, label FROM monthly_lines) USING (channel)
LEFT JOIN monthly_lines USING (channel, province, month_start, label)
GROUP BY ALL
