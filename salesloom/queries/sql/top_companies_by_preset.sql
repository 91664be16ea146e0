-- uses: chart_lines, preset_ranges
-- The ten best companies per province and preset range.
SELECT channel, dt_range, province,
       (row_number() OVER (
           PARTITION BY channel, dt_range, province ORDER BY amount_million DESC, company
       ))::INTEGER AS place,
       company, qty_mc, amount_million
FROM (
    SELECT channel, dt_range, province, company,
           @sum(qty_mc)::DOUBLE AS qty_mc, @sum(amount_million)::DOUBLE AS amount_million
    FROM chart_lines JOIN preset_ranges USING (channel) WHERE invoice_date >= cutoff GROUP BY ALL
)
QUALIFY place <= 10
