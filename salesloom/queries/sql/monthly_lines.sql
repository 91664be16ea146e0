-- uses: chart_lines
-- The charted sales with their month.
SELECT *, @month(invoice_date) AS month_start, strftime(invoice_date, '%b') AS label
FROM chart_lines
