-- uses: preset_ranges
-- The sales within each preset range.
SELECT channel, dt_range, latest_date, cutoff, count(*) AS line_count,
       coalesce(sum(qty_mc), 0)::DECIMAL(28, 6) AS qty_mc,
       coalesce(sum(amount_million), 0)::DECIMAL(28, 8) AS amount_million
FROM preset_ranges JOIN all_sales USING (channel)
WHERE invoice_date >= cutoff GROUP BY ALL
