-- uses: chart_lines
-- The companies of each channel by revenue.
SELECT *, row_number() OVER (PARTITION BY channel ORDER BY amount_million DESC, company) AS place
FROM (
    SELECT channel, company,
           @sum(qty_mc)::DOUBLE AS qty_mc, @sum(amount_million)::DOUBLE AS amount_million
    FROM chart_lines GROUP BY ALL
)
