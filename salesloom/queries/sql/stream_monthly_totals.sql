-- uses: monthly_lines
-- The charted totals per channel, province and month.
SELECT channel, province, month_start, count(*) AS line_count,
       @sum(qty_mc)::DOUBLE AS qty_mc, @sum(amount_million)::DOUBLE AS amount_million
FROM monthly_lines GROUP BY ALL
