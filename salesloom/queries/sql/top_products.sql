-- uses: chart_lines
-- The products of each channel by revenue.
SELECT *, row_number() OVER (PARTITION BY channel ORDER BY amount_million DESC, product) AS place
FROM (
    SELECT channel, product,
           @sum(qty_mc)::DOUBLE AS qty_mc, @sum(amount_million)::DOUBLE AS amount_million
    FROM chart_lines GROUP BY ALL
)
