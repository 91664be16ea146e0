-- uses: monthly_lines
-- The revenue of each city in every month with sales.
WITH entities AS (
    SELECT channel, city, first(province ORDER BY invoice_date, province) AS province
    FROM chart_lines GROUP BY channel, city
)
SELECT channel, city, month_start, label, e.province,
       @sum(amount_million)::DOUBLE AS amount_million
FROM entities e
JOIN (SELECT DISTINCT channel, month_start, label FROM monthly_lines) USING (channel)
LEFT JOIN monthly_lines USING (channel, city, month_start, label)
GROUP BY ALL
