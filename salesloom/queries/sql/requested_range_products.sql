-- uses: range_requests, chart_lines
-- The product totals of each requested range.
SELECT category, from_date, to_date, product, count(*) AS line_count,
       @sum(qty_mc)::DOUBLE AS qty_mc, @sum(amount_million)::DOUBLE AS amount_million
FROM (
    SELECT DISTINCT category, from_date::DATE AS from_date, to_date::DATE AS to_date
    FROM range_requests
)
JOIN chart_lines ON channel = category AND invoice_date BETWEEN from_date AND to_date
GROUP BY ALL
