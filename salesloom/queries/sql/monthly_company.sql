-- uses: monthly_lines
-- The revenue of each company in every month with sales.
WITH entities AS (
    SELECT channel, company, first(city ORDER BY invoice_date, city) AS city
    FROM chart_lines GROUP BY channel, company
)
SELECT channel, company, month_start, label, e.city,
       @sum(amount_million)::DOUBLE AS amount_million
FROM entities e
JOIN (SELECT DISTINCT channel, month_start, label FROM monthly_lines) USING (channel)
LEFT JOIN monthly_lines USING (channel, company, month_start, label)
GROUP BY ALL
